"""Generate synthetic annotated sentences for training the PII detector when real annotated text cannot be used.

All values are random. The sentences mix PII in common formats with hard negatives, numbers that only resemble PII.
Some formats count as PII only when preceded by a cue word.
"""

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.pii_spans import (
    CUES,
    KINDS,
    OTHER_NUMBER_CUES,
    Span,
    iban_remainder,
    is_valid,
    luhn_remainder,
)
from tallyhouse.operators.lineage import checkpoint

SPANS_TYPE = "array<struct<kind string, start int, end int>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Template placeholders: 9 = digit, 1 = non-zero digit, O = octet, H = hexadecimal group, W = word, Y = year, M = month.
_PII_TEMPLATES = {
    "email": (
        *("W@W.com", "W.W@W.W.org", "W99@W.net", "Wé@W.fr", "W@Wü.de"),
        *("W [at] W [dot] com", "W(at)W(dot)org", "W.W[at]W.net", "W (at) W dot com"),
    ),
    "ip": ("O.O.O.O", "O.O.O.O", "H:H:H:H:H:H:H:H", "H:H::H:H", "H:H:H::H"),
    "card": (
        "1999999999999999",
        "1999 9999 9999 9999",
        "1999-9999-9999-9999",
        "3999 999999 99999",
        "399999999999999",
    ),
    "phone": (
        *(
            "+1 (999) 999-9999",
            "+1-999-999-9999",
            "+19 99 9999 9999",
            "+19 9 99 99 99 99",
            "+19999999999",
        ),
        *(
            "+19 (0)99 9999999",
            "+19 999 999 999",
            "(199) 999-9999",
            "199-999-9999",
            "199.999.9999",
        ),
        *("01 99 99 99 99", "019 9999 9999", "0199/9999999", "(019) 9999 9999"),
    ),
    "iban": (
        "DE00999999999999999999",
        "ES00 9999 9999 9999 9999 9999",
        "NL00 BANK 9999 9999 99",
        "BE00 9999 9999 9999",
    ),
    "ssn": ("219-19-1999", "419-91-9199", "519-19-9919"),
}
_CUED_PII_TEMPLATES = {
    "card": ("1999999999999999", "1999 9999 9999 9999"),
    "phone": ("1999999999", "199-9999", "199 999 999", "199 999 9999", "01999 999999"),
    "ssn": ("319191999", "219 19 1999"),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "Y-M-M",
        "M.M.Y",
        "M/M/Y",
        "Y-M-M M:M:M",
        "M:M:M",
        "Y-Y",
        "Y Y Y",
        "(Y) 199-199",
        "19999-9999",
        "1.99999999",
    ),
    *(
        "1 999 999",
        "19.999.999",
        "199 999 999",
        "1.999.999.999",
        "19.9999 19.9999",
        "1999999.99",
        "199 19 1999 9 99",
    ),
    *(
        "19 19 19 19 19 19 19 19",
        "1 1 1 1 1 1 1 1 1",
        "199 199 199 199 199",
        "1999 1999",
        "19999 19999 19999",
    ),
    *(
        "1999999",
        "19999999",
        "199999999",
        "1999999999",
        "199999999999",
        "1999999999999",
        "9999999999999999",
    ),
    *(
        "1999 9999 9999 9999",
        "1999-9999-9999-9999",
        "199-9-99-999999-9",
        "1-999-99999-9",
        "+1999999",
        "+19.99999",
    ),
    *(
        "O.399.O.O",
        "O.O.O.1999",
        "H9999999999H9999999H",
        "W-1999-999999",
        "W::W",
        "add::face",
        "W @ W.W",
        "19@1.99",
    ),
)
_CUED_HARD_NEGATIVE_TEMPLATES = (
    "199-999-9999",
    "219-19-1999",
    "019 9999 9999",
    "0199/9999999",
)
_DELIMITERS = (
    *[("", " ")] * 6,
    ("", ". "),
    ("", ", "),
    ("", ".\n"),
    ("", "!! "),
    ("(", ") "),
    ('"', '" '),
    ("<", "> "),
)


def generate_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Return ``count`` synthetic sentences as ``text``, each annotated with its PII ``spans``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_sentence(Random(f"{seed}/{row_id}"))
                    for row_id in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, SPANS_ARROW_TYPE)}
            )

    # Checkpoint so that a downstream task does not need two Python workers at once.
    return checkpoint(
        spark.range(count).mapInArrow(
            generate_batches, f"text string, spans {SPANS_TYPE}"
        )
    )


def _generate_sentence(rng: Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(2):
        kind, has_cue = (
            rng.choice([*KINDS, "phone", "phone", *[None] * 7]),
            rng.random() < 0.4,
        )
        words = [
            _random_word(rng)
            for _ in range(rng.randrange(kind is None or not spans, 7))
        ]
        if has_cue:
            cue = rng.choice([str.lower, str.title, str.upper])(
                rng.choice(CUES.get(kind, OTHER_NUMBER_CUES))
            )
            words += [
                cue + rng.choice(["", ":"]),
                *(_random_word(rng) for _ in range(rng.choice([0, 0, 1, 2]))),
            ]
        opening, closing = rng.choice(_DELIMITERS)
        text += " ".join([*words, opening])
        value = _value(rng, kind, has_cue)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + closing
    return text.rstrip(), spans


def _value(rng: Random, kind: str | None, has_cue: bool) -> str:
    if kind is None:
        value = _fill_template(
            rng,
            rng.choice(
                _HARD_NEGATIVE_TEMPLATES + _CUED_HARD_NEGATIVE_TEMPLATES * 2 * has_cue
            ),
        )
        return _value(rng, kind, has_cue) if is_valid("card", value) else value
    if has_cue and kind in _CUED_PII_TEMPLATES and rng.random() < 0.5:
        return _fill_template(rng, rng.choice(_CUED_PII_TEMPLATES[kind]))
    value = _fill_template(rng, rng.choice(_PII_TEMPLATES[kind]))
    compact = "".join(filter(str.isalnum, value))
    if kind == "card":
        return value[:-1] + str(-luhn_remainder(compact[:-1] + "0") % 10)
    return (
        f"{value[:2]}{98 - iban_remainder(compact):02}{value[4:]}"
        if kind == "iban"
        else value
    )


def _fill_template(rng: Random, template: str) -> str:
    generators = {
        "9": lambda: rng.randrange(10),
        "1": lambda: rng.randrange(1, 10),
        "O": lambda: rng.randrange(256),
        "H": lambda: f"{rng.randrange(1 << 16):x}",
        "W": lambda: _random_word(rng),
        "Y": lambda: rng.randrange(1900, 2040),
        "M": lambda: f"{rng.randrange(1, 13):02}",
    }
    return "".join(
        str(generators[symbol]()) if symbol in generators else symbol
        for symbol in template
    )


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 9)))
