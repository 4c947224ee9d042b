"""Tests for spaced-seed decontamination, checked against a brute-force sliding-window reference."""

import random
import re
from itertools import combinations

import pyarrow as pa

from tallyhouse.llm import queries
from tallyhouse.llm.batches import tokenize_words
from tallyhouse.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tallyhouse.sources.tables import read_tables
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, table

OVERLAP_RULE = OverlapRule()


def make_benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def reference_overlaps(document, item):
    min_matches = min(OVERLAP_RULE.matches, len(item))
    for shift in range(-len(item), len(document)) if len(item) >= 7 else ():
        matches = [
            pos
            for pos, word in enumerate(document)
            if 0 <= pos - shift < len(item) and item[pos - shift] == word
        ]
        windows = [
            (first, last)
            for first, last in zip(matches, matches[min_matches - 1 :])
            if last - first < OVERLAP_RULE.window
        ]
        if windows:
            start, end = windows[0][0], windows[-1][1] + 1
            match_count = sum(start <= pos < end for pos in matches)
            yield start, end, match_count, end - start - match_count


def test_seed_masks_tolerate_any_three_mismatches_per_window():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in OVERLAP_RULE.masks
        for start in range(OVERLAP_RULE.window - len(mask) + 1)
    ]
    for mismatches in combinations(
        range(OVERLAP_RULE.window), OVERLAP_RULE.window - OVERLAP_RULE.matches
    ):
        assert any(placement.isdisjoint(mismatches) for placement in placements)


def test_tokenize_words_ignores_case_and_punctuation_across_scripts():
    tokens, counts = tokenize_words(
        pa.array(["skipped", " It’s ÉTÉ—42, ok?! ", "", "...", "漢字ab"])[1:]
    )
    assert (tokens.to_pylist(), counts.tolist()) == (
        ["it", "s", "été", "42", "ok", "漢", "字", "ab"],
        [5, 0, 0, 3],
    )


def test_overlaps_match_brute_force_reference(spark):
    rng = random.Random(0)
    items = [
        prose(f"item {size}", size).split() for size in (3, 7, 12, 13, 15, 40, 40)
    ] + [["la"] * 14]
    texts = []
    for seed in range(120):
        mutation_rate, item = rng.choice([0, 0.1, 0.2, 0.3]), rng.choice(items)
        passage = [
            word if rng.random() >= mutation_rate else "changed"
            for word in item[rng.choice([0, 0, 5]) : rng.choice([30, 99])]
        ]
        texts.append(
            [
                *prose(seed, rng.choice([0, 9])).split(),
                *passage,
                *prose(-seed, rng.choice([0, 9])).split(),
            ]
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(text, item)
    ]
    docs_df = make_documents(spark, [",\n".join(text).upper() for text in texts])
    assert (
        any(overlap[-1] for overlap in expected)
        and len({overlap[0] for overlap in expected}) < 100
    )
    assert_rows(
        find_overlaps(docs_df, make_benchmark(spark, enumerate(map(" ".join, items)))),
        set(expected),
    )


def test_edge_case_rows_are_checked_independently(spark, as_if_large):
    rows = make_edge_case_rows()
    long_text_suffix = " ".join(prose("long", 30_000).split()[-20:])
    benchmark_df = make_benchmark(
        spark,
        [
            (1, prose(1)),
            (1, prose(1)),
            (None, prose("same id")),
            (2, long_text_suffix),
            (3, None),
            (4, ""),
        ],
    )
    match_counts = {prose(1): 60, prose("same id"): 60, prose("long", 30_000): 20}
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    expected = [
        (
            row[0],
            row[1] in match_counts,
            int(row[1] in match_counts),
            match_counts.get(row[1], 0),
        )
        for row in rows
    ]
    assert_rows(contamination_report(docs_df, benchmark_df), expected)
    clean_df = make_documents(
        spark, [row for row in rows if row[1] not in match_counts]
    )
    assert_rows(
        drop_contaminated(docs_df, benchmark_df), with_conflicting_columns(clean_df)
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [prose(1), None]), make_benchmark(spark, [])
        ).count()
        == 2
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    docs, items = (
        df.collect() for df in read_tables(spark, sample, "documents", "benchmark")
    )
    item_pattern = re.compile("|".join(normalize(item.text) for item in items))
    expected = [
        (row.doc_id, bool(item_pattern.search(normalize(row.text)))) for row in docs
    ]
    assert any(flag for _, flag in expected)
    assert_rows(
        queries.benchmark_contamination(spark, sample).select("doc_id", "contaminated"),
        expected,
    )
