"""Rule-based URL filtering, with a fallback to the likelihood ratio of two character-level language models.

One model is trained on accepted URLs and the other on rejected URLs. Both are variable-order Markov models that
interpolate each observed context with its lower-order estimate using Witten-Bell smoothing. The implementation uses
only built-in Spark functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    left,
    lit,
    log,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.calibration import calibrate_thresholds
from tallyhouse.llm.rows import unique_column_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint_as_table

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_MAX_BROADCAST_NGRAMS = 500_000


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the longest matching ``rule`` and its ``verdict``, or nulls.

    The host is the text between the first ``://`` and the path, with ASCII letters lowercased. The path excludes the
    query and fragment. Both are empty if the URL is null or has no ``://``. Block rules win ties.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _AFTER_SCHEME, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, _UPPER, _UPPER.lower()), "path": path}
    )
    conditions = {
        rule: concat(lit("."), "host").endswith(f".{rule.host}")
        & col("path").startswith(rule.path)
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    }
    null_string = lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": coalesce(
                *(
                    when(cond, rule.host + rule.path)
                    for rule, cond in conditions.items()
                ),
                null_string,
            ),
            "verdict": coalesce(
                *(when(cond, rule.verdict) for rule, cond in conditions.items()),
                null_string,
            ),
        }
    )


def predict_missing_verdicts(
    pages: DataFrame, order: int = 5, false_block_cost: float = 1.0
) -> DataFrame:
    """Predict each null ``verdict`` from ``host`` and ``path``, using the labeled pages as training data.

    Adds ``log_ratio``: the per-character log-likelihood of the address (host and path) under the rejected-URL model
    minus that under the accepted-URL model. Contexts have up to ``order - 1`` characters. A page is blocked if its
    ratio is at least the added ``threshold``, which is calibrated on a 20% holdout of the labeled addresses.

    Addresses are deduplicated, and labeled as rejected if any of their pages is blocked. Empty addresses are scored
    like any other. With fewer than five calibration examples of either class, the threshold is null and all unlabeled
    pages are allowed.
    """
    address = concat_ws("", "host", "path")
    addresses, _ = checkpoint_as_table(
        pages.groupBy(address.alias("address"))
        .agg(F.max(col("verdict") == BLOCK).alias("label"))
        .withColumns(
            {
                "key": _address_key(col("address")),
                "held_out": pmod(xxhash64("address"), 5) == 0,
            }
        )
    )
    ngrams = addresses.select("*", _explode_ngrams(col("address"), order).alias("gram"))
    ngram_ratios, ngram_count = checkpoint_as_table(_log_ratios(ngrams, order))
    if ngram_count <= _MAX_BROADCAST_NGRAMS:
        ngram_ratios = broadcast(ngram_ratios)
    scored, _ = checkpoint_as_table(
        lookup_join(ngrams, ngram_ratios, ["gram"])
        .groupBy("key", "label", "held_out")
        .agg(avg("log_ratio").alias("score"))
    )
    calibrated = calibrate_thresholds(
        scored.filter("held_out").withColumn("group", lit("")), 0.0, false_block_cost
    )
    threshold = lit(dict(calibrated.collect()).get("")).cast("double")

    temp_col = unique_column_name(pages, "scored")
    log_ratio = col(temp_col)["score"]
    verdict = coalesce("verdict", when(log_ratio >= threshold, BLOCK).otherwise(ALLOW))
    return (
        pages.join(
            scored.select(struct("key", "score").alias(temp_col)),
            _address_key(address) == col(temp_col)["key"],
            "left",
        )
        .withColumns(
            {"verdict": verdict, "log_ratio": log_ratio, "threshold": threshold}
        )
        .drop(temp_col)
    )


def _address_key(address: Column) -> Column:
    return unhex(md5(address))


def _explode_ngrams(address: Column, order: int) -> Column:
    """Explode an address into character n-grams of length ``order``, padded with start and end markers."""
    padded = concat(lit(_START * (order - 1)), address, lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))."), 1))


def _log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Return each distinct ``gram`` with the rejected-to-accepted ``log_ratio`` of its last character's probability."""
    class_filters = {"rejected": col("label"), "accepted": ~col("label")}
    counts = ngrams.groupBy("gram").agg(
        *(
            count_if(in_class & ~col("held_out")).alias(name)
            for name, in_class in class_filters.items()
        )
    )
    suffixes = array(*(right("gram", lit(length)) for length in range(1, order + 1)))
    by_suffix = checkpoint_as_table(counts)[0].select(
        "*", posexplode(suffixes).alias("context_length", "ending")
    )

    # Each window partition has one row per next character, so its size is bounded by the alphabet.
    context_window = Window.partitionBy(left("ending", F.length("ending") - 1))
    statistics = (
        by_suffix.groupBy("ending")
        .agg(*(F.sum(name).alias(name) for name in class_filters))
        .select(
            "ending",
            *(_context_statistics(name, context_window) for name in class_filters),
        )
    )
    backoff_chains = (
        lookup_join(by_suffix.drop(*class_filters), statistics, ["ending"])
        .groupBy("gram")
        .agg(
            sort_array(collect_list(struct("context_length", *class_filters))).alias(
                "chain"
            )
        )
    )
    p_rejected, p_accepted = (
        aggregate(
            col("chain")[name], lit(_UNSEEN_CHARACTER_PROBABILITY), _witten_bell_smooth
        )
        for name in class_filters
    )
    return backoff_chains.select(
        "gram", log(p_rejected / p_accepted).alias("log_ratio")
    )


def _context_statistics(count_col: str, context_window: Window) -> Column:
    total = F.sum(count_col).over(context_window)
    distinct_chars = count_if(col(count_col) > 0).over(context_window)
    return struct(
        col(count_col).alias("seen"),
        total.alias("total"),
        distinct_chars.alias("kinds"),
    ).alias(count_col)


def _witten_bell_smooth(shorter: Column, own: Column) -> Column:
    """Interpolate the context's counts (``own``) with the lower-order probability (``shorter``).

    Witten-Bell weights the lower-order probability by the number of distinct characters observed after the context.
    """
    return coalesce(
        try_divide(own["seen"] + own["kinds"] * shorter, own["total"] + own["kinds"]),
        shorter,
    )
