"""Tests for stores, catalog tables, checkpoints, the JSON archive, XML parsing and text output."""

import uuid
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators.lineage import (
    PassTable,
    checkpoint_as_table,
    releasing_tables,
)
from tallyhouse.session import session_settings
from tallyhouse.sources.catalog import materialize
from tallyhouse.sources.folders import (
    new_workspace_path,
    configure_shared_folder,
    write_text_as,
)
from tallyhouse.sources.json_archive import ArchiveBatch, read_archive_lines
from tallyhouse.sources.xml_text import Marker, parse_xml
from tests.support import assert_rows, table


def make_failing_df(spark):
    return spark.range(4, numPartitions=4).selectExpr(
        "if(id < 3, id, raise_error('broken')) AS id"
    )


def test_store_reads_latest_version_or_all_appends(spark, store):
    assert store.latest("numbers") is None and store.appended("numbers") is None
    store.commit({"numbers": spark.range(2)}, "batch_1")
    store.commit({"numbers": spark.range(2, 3), "empty": spark.range(0)}, "batch_11")
    store.commit({"other": spark.range(9)})
    assert_rows(store.latest("numbers"), [(2,)])
    assert_rows(store.appended("numbers"), [(0,), (1,), (2,)])
    assert store.latest("empty").columns == ["id"]
    assert store.has_commit("batch_1") and not store.has_commit("1")


def test_failed_commit_leaves_no_partial_output(spark, store):
    store.commit({"numbers": spark.range(1)})
    with pytest.raises(Exception, match="broken"):
        store.commit({"numbers": spark.range(5), "other": make_failing_df(spark)})
    assert_rows(store.appended("numbers"), [(0,)])
    assert [path.name for path in Path(store.path).iterdir()] == ["00000001-run"]


@pytest.mark.parametrize("name", ["../outside", "_hidden", "a*", ""])
def test_store_rejects_invalid_table_names(spark, store, name):
    with pytest.raises(ValueError, match="folder name"):
        store.commit({name: spark.range(1)})


def test_workspace_path_is_under_checkpoint_dir(spark):
    assert new_workspace_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        configure_shared_folder(mock_spark)


def test_materialize_overwrites_table_and_preserves_it_on_failure(spark, store):
    table_name = "finance.numbers"
    materialize(spark.range(3), store, table_name)
    assert_rows(materialize(spark.range(7, 8), store, table_name), [(7,)])
    with pytest.raises(Exception, match="broken"):
        materialize(make_failing_df(spark), store, table_name)
    assert_rows(spark.table(table_name), [(7,)])
    materialize(spark.range(1).withColumn("added", lit("x")), store, table_name)
    assert_rows(spark.table(table_name), [(0, "x")])


def test_table_remains_available_during_schema_change(spark, store, monkeypatch):
    table_name = "finance.changing"
    original_sql = spark.sql
    observed_columns = []
    materialize(spark.range(3), store, table_name)

    def spy_on_sql(*args, **kwargs):
        original_sql(*args, **kwargs)
        observed_columns.append(spark.table(table_name).columns)

    monkeypatch.setattr(spark, "sql", spy_on_sql)
    materialize(spark.range(1).toDF("renamed"), store, table_name)
    assert observed_columns == [["renamed"]]


def test_pass_table_deletes_files_from_previous_pass(spark):
    pass_table = PassTable()
    first_df, _ = pass_table.replace(spark.range(3))
    files = [Path(urlsplit(uri).path) for uri in first_df.inputFiles()]
    second_df, row_count = pass_table.replace(first_df.filter("id > 0"))
    assert row_count == second_df.count() == 2 and not any(
        path.exists() for path in files
    )


def test_releasing_tables_deletes_only_tables_created_in_scope(spark):
    outer_table = PassTable()
    with releasing_tables():
        inner_df, _ = checkpoint_as_table(spark.range(3))
        files = [Path(urlsplit(uri).path) for uri in inner_df.inputFiles()]
        outer_df, _ = outer_table.replace(inner_df)
    assert outer_df.count() == 3 and not any(path.exists() for path in files)


def test_materialize_does_not_overwrite_managed_table(spark, store):
    spark.range(2).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="does not own"):
        materialize(spark.range(1), store, "someone_elses")
    assert spark.table("someone_elses").count() == 2


def test_archive_batch_overwrites_only_its_own_files(spark, tmp_path):
    first_batch, second_batch, next_day_batch = (
        ArchiveBatch(str(tmp_path), "numbers", date(2025, 1, day), watermark)
        for day, watermark in ((1, 0), (1, 10), (2, 12))
    )
    for batch, max_id in (
        (first_batch, 99),
        (second_batch, 12),
        (next_day_batch, 13),
        (first_batch, 10),
    ):
        df = spark.range(batch.mark + 1, max_id + 1, numPartitions=1)
        assert batch.write(df, max_rows_per_file=4) == max_id - batch.mark
    assert sorted(
        len(part_file.read_text().splitlines())
        for part_file in Path(first_batch.path).glob("*.json")
    ) == [2, 4, 4]
    daily_counts_df = (
        read_archive_lines(spark, str(tmp_path), "numbers")
        .groupBy("event_date")
        .count()
    )
    assert_rows(daily_counts_df, [(date(2025, 1, 1), 12), (date(2025, 1, 2), 1)])
    assert (
        ArchiveBatch.find_complete(spark, str(tmp_path), "numbers", 12)
        == next_day_batch
    )
    assert ArchiveBatch.find_complete(spark, str(tmp_path), "numbers", 1) is None


@pytest.mark.parametrize("case_sensitive_session", [False, True])
def test_parse_xml_extracts_declared_fields(spark, case_sensitive_session):
    null_fields = (None, None)
    cases = {
        '<R><M/><A x=" 1 " y="2"/><T>t</T></R>': (True, True, ([("1", "2")], "t")),
        "<R><A x='0'/><T>early</T><M/><A/></R>": (True, True, ([null_fields], None)),
        "<R><M/><A><x>1</x><x>2</x><Y>3</Y></A></R>": (
            True,
            True,
            ([("1", "3")], None),
        ),
        '<R><M/><a x="1"/><A X="1" z="a X=b"/><t>no</t></R>': (
            True,
            True,
            ([null_fields], None),
        ),
        '<R><M/><T>an X = "1" A/a </T></R>': (True, True, ([], 'an X = "1" A/a')),
        "<R/><R><M/></R>": (True, False, ([], None)),
        "<r><M/></r>": (True, None, None),
        "<R>": (False, None, None),
        None: (False, None, None),
    }
    with session_settings(spark, {"spark.sql.caseSensitive": case_sensitive_session}):
        xml_df = table(spark, "xml string", [(xml,) for xml in cases])
        parsed_df = parse_xml(
            xml_df, col("xml"), ["R/A*/x", "R/A*/~y", "R/T"], Marker("R", "M")
        )
        assert_rows(parsed_df, [(xml, *expected) for xml, expected in cases.items()])


def test_write_text_as_sets_extension_and_does_not_overwrite_directory(spark, tmp_path):
    write_text_as(
        spark,
        table(spark, "line string", [["a"], ["b"]]).repartition(2).write,
        f"{tmp_path}/out/",
        ".log",
    )
    with pytest.raises(OSError, match="could not publish"):
        write_text_as(
            spark, table(spark, "line string", [["c"]]).write, f"{tmp_path}/out", ".log"
        )
    assert sorted(
        "".join(path.read_text() for path in tmp_path.glob("*/part-*.log")).split()
    ) == ["a", "b"]
    assert not list(tmp_path.rglob("*.txt"))
