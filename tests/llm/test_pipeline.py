"""Test the pipeline on a corpus with injected cases, and every query on empty tables. All data is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import run_queries, table, write_tables

ALL_QUERIES = (
    corpus_pipeline.run,
    queries.lattice_likelihood,
    queries.source_mix,
    queries.multiprobe_neighbours,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.personal_data,
    queries.url_verdicts,
    queries.document_languages,
)


def write_corpus(spark, folder, rows=(), labels=(), benchmark_items=()):
    return write_tables(
        folder,
        documents=with_conflicting_columns(make_documents(spark, rows)),
        labels=table(spark, "doc_id bigint, toxic int", labels),
        benchmark=table(spark, "item_id bigint, text string", benchmark_items),
        embeddings=table(spark, "vec_id bigint, embedding array<float>", []),
        pages=table(spark, "page_id bigint, url string, html string", []),
    )


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    texts = {100 + n: prose(f"x{n}") + " grobnak" * (n % 2) for n in range(40)}
    texts |= {
        200: prose("long", 30_000) + " more",
        201: f"so {prose('item', 20)} ends",
        202: "mail a@example.org now",
    }
    rows = [
        *make_edge_case_rows(),
        *((doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()),
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        rows,
        [(100 + n, n % 2) for n in range(30)],
        [(1, prose("item", 20))],
    )
    removed_ids = {
        "toxicity": range(101, 140, 2),
        "near_duplicates": [1, 2, 11, 22, 200, None],
        "decontamination": [201],
    }

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{folder}/{name}")
        input_ids, output_ids = (
            Counter(row.doc_id for row in df.select("doc_id").collect())
            for df in (input_docs, docs)
        )
        assert docs.dtypes == input_docs.dtypes and input_ids == output_ids + Counter(
            removed_ids.get(name, [])
        )
    assert docs.filter("doc_id = 202").first()[1:5] == (
        "mail [EMAIL] now",
        "en",
        "web",
        16,
    )
    copy_counts_df = (
        mix_stage(spark, docs, folder)
        .filter("source = 'books'")
        .groupBy("doc_id")
        .count()
    )
    assert {row["count"] for row in copy_counts_df.collect()} == {3}


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return run_queries(
        spark, write_corpus(spark, tmp_path_factory.mktemp("empty")), ALL_QUERIES
    )


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(on_empty_tables, query):
    assert on_empty_tables[query].result() == []
