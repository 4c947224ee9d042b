"""Small test corpora covering edge-case rows. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "rank",
    "score",
    "size",
    "pattern",
    "fingerprint",
    "found",
    "planned",
    "label",
    "group",
    "id",
)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7)))
        for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\nthree ",
    "ÉTÉ été İ   no break \x1c\x85 😀 \x00 ▁",
    "12345 !!!",
    "again " * 50,
    "x" * 20_000,
    prose("long", 30_000),
    *(prose(seed) for seed in range(12)),
    prose(0),
]


def make_edge_case_rows():
    """Return document rows that include duplicate IDs, rows and texts, and at least one null in every column."""
    sources = ["web", "web", "books", None, "Web"]
    rows = [
        (n, text, "en" if n % 4 else None, sources[n % 5], len(text or ""))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        rows[11],
        (12, prose("same id"), "de", "web", 1),
        (None, prose("no id"), "en", "web", 1),
        (None,) * 5,
    ]


def make_documents(spark, rows):
    """Build a documents DataFrame from row tuples or texts. Each text gets its index as its ID."""
    records = [
        row if isinstance(row, tuple) else (n, row, "en", "web", len(row or ""))
        for n, row in enumerate(rows)
    ]
    return table(spark, DOCUMENT_SCHEMA, records).coalesce(2)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def tokenize(text):
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
