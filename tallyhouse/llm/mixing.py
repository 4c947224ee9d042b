"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same membership pattern are placed on a ring, ordered by a seeded hash. A minimum-cost flow
determines how many words each source samples from that ring. Sources are assigned consecutive ranges, wrapping around
as needed, and a document is assigned to the range that contains its midpoint. As a result, each range is off by less
than one document, and the copy counts of two documents with the same pattern differ by at most one.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    flatten,
    lit,
    regexp_count,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.llm.flow import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tallyhouse.llm.rows import unique_column_name
from tallyhouse.operators.lineage import checkpoint_as_table
from tallyhouse.operators.ordered import running_totals
from tallyhouse.sources.tables import create_local_dataframe

_RING_POSITION_TYPE = "struct<laps int, last_draw bigint>"
_RING_RANGES_SCHEMA = f"pattern array<string>, stretches array<struct<source string, start {_RING_POSITION_TYPE}, stop {_RING_POSITION_TYPE}>>"


@dataclass(frozen=True)
class MixPlan:
    """Each source's size and target in words, and the ring ranges assigned to it (``stretches``).

    ``sized`` holds the ``doc_id``, ``pattern`` and ``size`` of every row that the plan was built from.
    """

    sizes: Mapping[Source, int]
    targets: Mapping[Source, float]
    stretches: DataFrame
    sized: DataFrame
    seed: int


def word_count(text: Column | str = "text") -> Column:
    """Count the tokens separated by ASCII whitespace; return 0 for null."""
    return coalesce_zero(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def plan_mix(
    docs: DataFrame,
    sources: Column,
    weights: Mapping[Source, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, using each document at most ``max_epochs`` times.

    ``sources`` is the array of a document's sources. A null element counts as a regular source, while documents with a
    null or empty array are excluded. ``weights`` is either a mapping by source name, defaulting to 0, or a list that is
    cycled over the sources in code point order, null last. If sources overlap too much to meet every target, the flow
    satisfies as much as possible.

    The flow is solved on one row per membership pattern. Raises ``ValueError`` if there are more than ``max_patterns``.
    """
    doc_sizes_df, _ = checkpoint_as_table(
        docs.select(
            "doc_id", _pattern(sources).alias("pattern"), word_count().alias("size")
        )
    )
    pattern_totals_df = (
        doc_sizes_df.filter(F.size("pattern") > 0).groupBy("pattern").agg(F.sum("size"))
    )
    capacities = {
        tuple(pattern): size
        for pattern, size in pattern_totals_df.orderBy("pattern").take(max_patterns + 1)
    }
    if len(capacities) > max_patterns:
        raise ValueError(
            f"over {max_patterns} membership patterns; merge small sources or raise max_patterns"
        )
    sizes = Counter()
    for pattern, size in capacities.items():
        sizes.update(dict.fromkeys(pattern, size))
    if not isinstance(weights, Mapping):
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle(weights),
            )
        )
    targets = compute_capped_targets(
        sizes, weights, share * sum(capacities.values()), max_epochs
    )
    flows = solve_min_cost_flow(
        capacities,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )
    return MixPlan(
        dict(sizes),
        targets,
        _compute_ring_ranges(doc_sizes_df, capacities, flows, seed),
        doc_sizes_df,
        seed,
    )


def sample_documents(docs: DataFrame, sources: Column, plan: MixPlan) -> DataFrame:
    """Add a ``drawn_for`` array with one entry per sampled copy, naming the source that the copy counts towards.

    This needs no shuffle and does not read the text. Rows with the same sources and ``doc_id``, including null, are
    sampled identically. An empty document contributes no words but is sampled like any other.
    """
    plan_col = unique_column_name(docs, "planned")
    sampling_hash = _sampling_hash(plan.seed)

    def count_copies_before(position: Column) -> Column:
        return position["laps"] + coalesce_zero(
            (sampling_hash <= position["last_draw"]).cast("int")
        )

    copies = transform(
        col(plan_col)["stretches"],
        lambda r: array_repeat(
            r["source"],
            count_copies_before(r["stop"]) - count_copies_before(r["start"]),
        ),
    )
    ranges_df = broadcast(plan.stretches.select(struct("*").alias(plan_col)))
    return (
        docs.join(ranges_df, _pattern(sources) == col(plan_col)["pattern"], "left")
        .withColumn("drawn_for", coalesce(flatten(copies), array()))
        .drop(plan_col)
    )


def mix_documents(docs: DataFrame, sources: Column, plan: MixPlan) -> DataFrame:
    """Return one row per sampled copy, with a zero-based ``copy_no`` and the copy's source in ``drawn_for``."""
    sampled_df = sample_documents(docs, sources, plan).drop("copy_no")
    return sampled_df.selectExpr(
        "* EXCEPT (drawn_for)", "posexplode(drawn_for) AS (copy_no, drawn_for)"
    )


def _pattern(sources: Column) -> Column:
    return sort_array(array_distinct(sources.cast("array<string>")))


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), col("doc_id").cast("bigint"))


def _compute_ring_ranges(
    doc_sizes_df: DataFrame,
    capacities: Mapping[Pattern, int],
    flows: Mapping[Pattern, Mapping[Source, int]],
    seed: int,
) -> DataFrame:
    """Convert word allocations to ring ranges, each bound being (full passes, last hash included in the next pass)."""
    bounds = {
        pattern: [
            divmod(offset, capacities[pattern])
            for offset in accumulate(allocation.values(), initial=0)
        ]
        for pattern, allocation in flows.items()
    }
    split_points = {
        (pattern, offset)
        for pattern, positions in bounds.items()
        for _, offset in positions
        if offset
    }
    hash_sizes_df = doc_sizes_df.groupBy(
        "pattern", _sampling_hash(seed).alias("draw")
    ).agg(F.sum("size").alias("size"))
    cutoffs_df = (
        running_totals(hash_sizes_df, ["pattern"], ["draw"], {"reached": col("size")})
        .join(
            broadcast(
                create_local_dataframe(
                    doc_sizes_df.sparkSession,
                    "pattern array<string>, words bigint",
                    split_points,
                )
            ),
            "pattern",
        )
        .filter(2 * col("reached") - col("size") < 2 * col("words"))
        .groupBy("pattern", "words")
        .agg(F.max("draw"))
    )
    cutoff_hashes = {
        (tuple(pattern), offset): max_hash
        for pattern, offset, max_hash in cutoffs_df.collect()
    }
    rows = []
    for pattern, allocation in flows.items():
        positions = [
            (full_passes, cutoff_hashes.get((pattern, offset)))
            for full_passes, offset in bounds[pattern]
        ]
        rows.append(
            (
                pattern,
                [
                    (source, *endpoints)
                    for source, endpoints in zip(allocation, pairwise(positions))
                ],
            )
        )
    return create_local_dataframe(doc_sizes_df.sparkSession, _RING_RANGES_SCHEMA, rows)
