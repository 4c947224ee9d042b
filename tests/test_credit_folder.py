"""Test credit document ingestion from a watched folder. All input files are synthetic."""

import json
import os
import time
import tracemalloc
import weakref
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import arrow_udf, col, concat_ws

from tallyhouse.plans.credit.reports import QUARANTINE
from tallyhouse.sources import files as whole_files
from tallyhouse.sources.xml_tree import map_documents
from tallyhouse.streaming.credit_folder import (
    PUBLISHED,
    read_file_receipts,
    ingest_folder,
    read_published_documents,
)
from tallyhouse.streaming.folder import watch_folder
from tests.credit_by_hand import AS_OF
from tests.credit_files import borrower_xml, report
from tests.support import assert_rows


def write_inbox_files(inbox, files, days_ago=0):
    for name, content in files.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (time.time() - days_ago * 86_400,) * 2)


def make_report_with_score(score):
    return report(borrower_xml(("Zoë", "Alder"), score=str(score))).encode()


def test_ingests_each_file_exactly_once_regardless_of_name_size_or_content(
    spark, store, tmp_path
):
    inbox = tmp_path / "in box 100%"
    invalid_files = {
        "empty.xml": b"",
        "latin.xml": make_report_with_score(1).decode().encode("latin-1"),
        "cut.xml.gz": make_report_with_score(1)[:-3],
    }
    valid_files = {
        "_b.xml": make_report_with_score(600),
        ".c.xml": make_report_with_score(601),
        "_deep/.er/d=1 %41 [*].xml": make_report_with_score(602),
    }
    write_inbox_files(inbox, invalid_files | valid_files)
    for _ in range(2):
        ingest_folder(str(inbox), store, AS_OF)

    outcomes = [
        ("no_text", None),
        ("bad_encoding", None),
        ("malformed", None),
        ("ok", 600),
        ("ok", 601),
        ("ok", 602),
    ]
    expected = [
        (path, len(content), *outcome)
        for (path, content), outcome in zip(
            (invalid_files | valid_files).items(), outcomes
        )
    ]
    assert_rows(
        read_file_receipts(store).select("path", "file_bytes", "status", "risk_score"),
        expected,
    )
    assert_rows(
        store.appended(QUARANTINE).select("object_key", "content"),
        invalid_files.items(),
    )
    assert len(list(Path(store.path).iterdir())) == 1


def test_overwritten_and_backdated_files_update_published_documents(
    spark, store, tmp_path
):
    inbox = tmp_path / "inbox"
    deliveries = [
        {
            "a/one.xml": make_report_with_score(600),
            "b/one.xml": make_report_with_score(610),
            "_two.xml": make_report_with_score(620),
            "x" * 251 + ".xml": make_report_with_score(1),
        },
        {
            "a/one.xml": make_report_with_score(700),
            "_two.xml": b"<cut",
            "late.xml": make_report_with_score(630),
        },
        {"late.xml": make_report_with_score(630)},
    ]
    inbox.mkdir()
    for run_index, files in enumerate([{}, *deliveries, {}]):
        write_inbox_files(inbox, files, days_ago=30 * run_index)
        ingest_folder(str(inbox), store, AS_OF, publish=True)

    expected = [
        (2, "a/one.xml", 700),
        (1, "_two.xml", 620),
        (3, "late.xml", 630),
        (1, "x" * 251 + ".xml", 1),
    ]
    assert_rows(
        read_published_documents(store).select("delivery", "object_key", "risk_score"),
        expected,
    )
    document = json.loads(Path(store.path, PUBLISHED, "one.json").read_bytes())
    assert (len(document), document["username"], document["total_accounts"]) == (
        50,
        "Zoë Alder",
        None,
    )
    assert read_file_receipts(store).count() == sum(map(len, deliveries))


def test_write_files_and_watch_folder_limit_arrow_batch_size(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)

    @arrow_udf("bigint")
    def get_batch_bytes(contents: pa.Array) -> pa.Array:
        return pa.array([contents.nbytes] * len(contents), pa.int64())

    def measure_batch_sizes(files_df, _delivery):
        return {
            "batches": files_df.coalesce(1).select(
                get_batch_bytes("content").alias("size")
            )
        }

    large_files_df = spark.range(100, numPartitions=1).selectExpr(
        "id", "rpad(string(id), 200000, 'x') AS content"
    )
    whole_files.write_files(
        large_files_df.withColumn(
            "path", concat_ws(".", get_batch_bytes("content"), "id")
        ),
        str(inbox),
    )
    watch_folder(str(inbox), store, measure_batch_sizes)

    write_batch_sizes = [int(path.stem) for path in inbox.iterdir()]
    read_batch_sizes = [row.size for row in store.appended("batches").collect()]
    assert len(write_batch_sizes) == len(read_batch_sizes) == 100
    assert max(write_batch_sizes) < 3 << 20 and max(read_batch_sizes) < 3 << 20
    assert spark.conf.get(config_key) == original_value


def test_map_documents_limits_parsed_objects_in_memory(spark):
    class Fields(dict):
        pass

    weak_refs = []

    def count_live_objects(_root):
        fields = Fields(held=sum(ref() is not None for ref in weak_refs))
        weak_refs.append(weakref.ref(fields))
        return fields

    xml_df = spark.range(1_000, numPartitions=1).selectExpr(
        "concat('<a>', id, '</a>') AS xml"
    )
    parsed_rows = xml_df.select(
        map_documents(col("xml"), count_live_objects, "struct<held int>")
    ).collect()
    assert (
        len(parsed_rows) == 1_000
        and max(fields.held for (fields,) in parsed_rows) < 300
    )


def test_local_folder_listing_matches_arrow_with_bounded_memory(tmp_path):
    write_inbox_files(tmp_path, {f"{n}.xml": b"x" * (n % 3) for n in range(2_000)})
    (tmp_path / "link.xml").symlink_to(tmp_path / "2.xml")
    (tmp_path / "broken.xml").symlink_to(tmp_path / "gone")
    local_fs = LocalFileSystem()
    expected = set(
        whole_files._iter_entries(SubTreeFileSystem(str(tmp_path), local_fs), "", "")
    )

    tracemalloc.start()
    matches = [
        entry in expected
        for entry in whole_files._iter_entries(local_fs, str(tmp_path), "")
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches == [True] * 2_001 and peak_bytes < 100_000
    assert not list(whole_files._iter_entries(local_fs, str(tmp_path), "gone"))


def test_running_stream_ingests_new_files(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    deadline = time.monotonic() + 120
    write_inbox_files(inbox, {"first.xml": make_report_with_score(600)})
    write_inbox_files(tmp_path, {"second.xml": make_report_with_score(700)})

    def wait_until(condition):
        while not condition():
            assert not job.done(), job.exception()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(ingest_folder, str(inbox), store, AS_OF, every="1 second")
        try:
            wait_until(lambda: spark.streams.active)
            (tmp_path / "second.xml").rename(inbox / "second.xml")
            wait_until(lambda: store.has_commit("delivery_2"))
        finally:
            for stream in spark.streams.active:
                stream.stop()

    receipts_df = read_file_receipts(store).select("path", "delivery", "risk_score")
    assert_rows(receipts_df, [("first.xml", 1, 600), ("second.xml", 2, 700)])
