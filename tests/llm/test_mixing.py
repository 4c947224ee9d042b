"""Test source mixing: min-cost flow against brute force, and sampled documents against their targets."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import array, col, desc

from tallyhouse.llm import queries
from tallyhouse.llm.flow import compute_capped_targets, solve_min_cost_flow
from tallyhouse.llm.mixing import sample_documents, mix_documents, plan_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows, get_physical_plan, table, write_tables


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 1, "b": 8, "c": 91, "empty": 0, "unwanted": 5}
    weights = {"a": 5, "b": 2, "c": 1, "empty": 9}
    assert compute_capped_targets(sizes, weights, 100, 3) == {
        "a": 3,
        "b": 24,
        "c": 73,
        "empty": 0,
        "unwanted": 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    capacities = {
        pattern: rng.randint(1, 2) for pattern in [("a", "b"), ("b", None), ("a",)]
    }
    quotas = {source: rng.randint(0, 4) for source in ("a", "b", None)}
    arcs = [(pattern, source) for pattern in capacities for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        feasible = inflow <= Counter(quotas) and all(
            outflow[p] <= 2 * size for p, size in capacities.items()
        )
        cost = sum(
            1 + unit // size
            for pattern, size in capacities.items()
            for unit in range(outflow[pattern])
        )
        return feasible, outflow.total(), -cost

    flow = solve_min_cost_flow(capacities, quotas, max_epochs=2, steps_per_epoch=1)
    actual = [flow.get(pattern, {}).get(source, 0) for pattern, source in arcs]
    assert score_flow(actual) == max(
        map(score_flow, product(range(5), repeat=len(arcs)))
    )


def test_assigns_shared_documents_to_avoid_oversampling(spark, as_if_large):
    memberships = (
        [["code"]] * 10 + [["web", "code", "web"]] * 40 + [["web"]] * 50 + [[], None]
    )
    rows = [(n, "three small words", sources) for n, sources in enumerate(memberships)]
    docs = table(spark, "doc_id bigint, text string, tags array<string>", rows)
    sampled_df = sample_documents(
        docs, col("tags"), plan_mix(docs, col("tags"), {"code": 1, "web": 1})
    )
    assert_rows(
        sampled_df.select("doc_id", "drawn_for"),
        enumerate([["code"]] * 50 + [["web"]] * 50 + [[], []]),
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(sampled_df)


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_each_source_is_within_one_document_of_target(spark, sample, tmp_path, tables):
    folder = (
        sample
        if tables == "sample"
        else write_tables(
            tmp_path, documents=make_documents(spark, make_edge_case_rows())
        )
    )
    result = queries.source_mix(spark, folder).collect()
    rows_by_source = defaultdict(list)
    input_rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert_rows(
        [row[:2] for row in result],
        [(row.doc_id, len(tokenize(row.text))) for row in input_rows],
    )
    for row in result:
        rows_by_source[row.source].append(row)
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        sum(row.size for row in result)
    )
    for rows in rows_by_source.values():
        copy_counts = {row.taken / row.size for row in rows if row.size}
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) + 1
        )
        assert copy_counts <= {0, 1, 2, 3} and max(copy_counts) - min(copy_counts) <= 1


def test_sampling_depends_on_seed_but_not_row_order(spark):
    def sample_doc_ids(docs, seed):
        plan = plan_mix(docs, array("source"), [1], share=0.5, seed=seed)
        return sorted(
            row.doc_id for row in mix_documents(docs, array("source"), plan).collect()
        )

    docs = make_documents(spark, ["a word"] * 40)
    doc_ids = sample_doc_ids(docs, 0)
    assert len(doc_ids) == 20 and doc_ids == sample_doc_ids(
        docs.orderBy(desc("doc_id")), 0
    ) != sample_doc_ids(docs, 1)


def test_copies_are_numbered_and_preserve_all_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, ["a word"]))
    mixed_df = mix_documents(
        docs, array("source"), plan_mix(docs, array("source"), {"web": 1}, share=9)
    )
    assert_rows(
        mixed_df.select("copy_no", "drawn_for", *CONFLICTING_COLUMNS),
        [(n, "web", *["theirs"] * len(CONFLICTING_COLUMNS)) for n in range(3)],
    )


def test_exceeding_max_patterns_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="membership patterns"):
        plan_mix(
            make_documents(spark, ["a", "b", "c"]), array("text"), [1], max_patterns=2
        )
