"""Tests for the shared chunking, Bloom filter and tiling utilities, and for the CLI."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.batches import chunk_slices
from tallyhouse.llm.bloom import build_bloom_filter, bloom_semi_join
from tallyhouse.llm.tiles import search_cells
from tallyhouse.llm.warc import read_warc
from tests.support import assert_rows, get_data_folder


def test_chunks_cover_every_item_once_and_stay_near_target_size():
    sizes = np.array([3, 3, 3, 50, 0, 1, 9, 9])
    chunks = list(chunk_slices(sizes, 10))
    assert np.concatenate([sizes[chunk] for chunk in chunks]).tolist() == sizes.tolist()
    assert all(sizes[chunk].sum() < 10 + sizes[chunk].max() for chunk in chunks)
    assert not list(chunk_slices(sizes[:0], 10))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    bloom = build_bloom_filter(hashes_df.filter("id < 2000").select("hash"), 2_000)
    matched_indices = bloom.positions_in(
        hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert (
        matched_indices[:2_000].tolist() == list(range(2_000))
        and len(matched_indices) < 2_005
    )


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000).withColumn("filter", lit("theirs"))
    result_df = bloom_semi_join(df, col("id"), spark.range(0, 100_000, 10))
    assert (
        result_df.columns == df.columns
        and result_df.filter("id % 10 = 0").count() == 10_000
        and result_df.count() < 10_050
    )


def test_skewed_cell_is_split_into_tiles_covering_each_pair_once(spark):
    def make_skewed_df(count):
        return spark.range(count).selectExpr(
            "if(id % 3 = 0, -1, id % 50) AS cell", "id AS salt"
        )

    def count_tile_rows(cell, entries, probes):
        return pa.table(
            {"cell": [cell], "entries": [entries.num_rows], "probes": [probes.num_rows]}
        )

    tiles = search_cells(
        make_skewed_df(1500),
        make_skewed_df(600),
        count_tile_rows,
        "cell bigint, entries bigint, probes bigint",
        100,
        50,
    ).collect()
    entry_counts, probe_counts = (
        Counter(row.cell for row in make_skewed_df(count).collect())
        for count in (1500, 600)
    )
    assert sum(tile.entries * tile.probes for tile in tiles) == sum(
        entry_counts[cell] * probe_counts[cell] for cell in entry_counts
    )
    assert (
        max(tile.entries for tile in tiles) < 150
        and max(tile.probes for tile in tiles) < 75
    )


def test_jobs_run_from_the_command_line(spark, tmp_path):
    main(["source-mix", get_data_folder("sf0.001"), f"{tmp_path}/mix"])
    assert "taken" in spark.read.parquet(f"{tmp_path}/mix").columns

    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "made-up.arc").write_bytes(
        b"junk\ndns:a.example 192.0.2.1 19990101000000 text/dns 2\nok\n"
    )
    main(["convert-archives", f"{tmp_path}/arc", f"{tmp_path}/out"])
    assert_rows(
        read_warc(spark, f"{tmp_path}/out/warc").select("record_type", "payload"),
        [("resource", b"ok")],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/damage").drop("archive"),
        [(0, "bad_header")],
    )
