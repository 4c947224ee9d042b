"""Tests for the incremental load: parity with reference SQL, failure recovery, idempotency and malformed input."""

import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, day, get_json_object, length, lit, repeat

from tallyhouse.plans.load import (
    audits,
    backlog,
    history,
    queries,
    sql,
    staging,
    upsert,
)
from tallyhouse.plans.load.feed import LoadError, load_feed
from tallyhouse.plans.load.incremental import (
    LOADED_ON,
    Source,
    IncrementalTableLoader,
    run_incremental,
)
from tallyhouse.plans.load.run_log import RUN_LOG
from tallyhouse.plans.load.staging import REJECTED, Field, Layout
from tallyhouse.plans.load.tickets import (
    HISTORY_LAYOUT,
    TICKET_LAYOUT,
    TICKET_VERSION,
    TRACKED_COLUMNS,
)
from tallyhouse.plans.load.warehouse import WarehouseTable
from tallyhouse.sources.json_archive import read_archive_lines
from tallyhouse.sources.store import Store
from tallyhouse.streaming.landed import LINE_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    run_queries,
    table,
    write_tables,
)
from tests.ticket_rows import (
    MEMBER_SCHEMA,
    EDGE_CASE_LINES,
    EDGE_CASE_TICKETS,
    TICKET_SCHEMA,
    to_json_line,
    make_raw_line_rows,
)

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)

SQL_BY_QUERY = {
    queries.incremental_load_run: sql.THREE_RUNS,
    queries.incremental_load_restart: sql.RESTARTED_RUN,
    queries.load_incremental_extract: sql.INCREMENTAL_EXTRACT,
    queries.load_staging_copy: sql.STAGING_COPY,
    queries.load_rejected_lines: sql.REJECTED_LINES,
    queries.staged_load_merge: sql.MERGED_BACKLOG,
    queries.load_run_metrics: sql.DAY_LOG,
    queries.load_skipped_rows: sql.SKIPPED_ROWS,
    queries.load_lost_rows: sql.LOST_ROWS,
    queries.load_repair_run: sql.REPAIRED_TABLE,
    queries.load_version_history: sql.VERSION_HISTORY,
    queries.load_upsert_latest: sql.UPSERTED_TICKETS,
    queries.load_source_reconciliation: sql.SOURCE_RECONCILIATION,
    queries.load_field_drift: sql.FIELD_DRIFT,
}


@pytest.fixture(scope="module")
def odd_lines(spark):
    return table(spark, LINE_SCHEMA, EDGE_CASE_LINES)


@pytest.fixture(scope="module")
def odd_folder(spark, odd_lines, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("load"),
        landed_ticket_lines=odd_lines,
        support_tickets=table(spark, TICKET_SCHEMA, EDGE_CASE_TICKETS),
        members=table(spark, MEMBER_SCHEMA, [{"member_id": 0}]),
    )


@pytest.fixture(scope="module", params=["odd_folder", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_queries(spark, folder, SQL_BY_QUERY)


def make_numbers_source(spark, max_id):
    return Source("numbers", spark.range(1, max_id + 1))


def read_archived_ids(spark, root):
    lines_df = read_archive_lines(spark, f"{root}/archive", "numbers")
    return lines_df.select(
        "event_date",
        get_json_object(col("raw_line").cast("string"), "$.id").cast("int"),
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(folder, results, query):
    assert_matches_sql(results[query].result(), SQL_BY_QUERY[query], folder)


def test_rejects_lines_with_first_matching_reason(spark, store):
    # Synthetic lines keyed by expected rejection reason; all but the None group are intentionally invalid.
    cases = {
        "bad_json": [
            b"",
            b"null",
            b"7",
            b'[{"id":1}]',
            b'{"id":1',
            b'{"id":1} x',
            b'{"id":1}{"id":2}',
            b'{"id":1},1',
        ]
        + [
            b'{"id":1}]',
            b"{'id':1}",
            b'{"id":1,}',
            b'{"id":01}',
            b'{"id":1,"a":NaN}',
            b'{"id":1,"a":"\t"}',
        ]
        + [b'\xef\xbb\xbf{"id":1}', b'{"id":1}\xff', b'{"id":1}//'],
        "bad_id": [
            b"{}",
            b'{"ID":1}',
            b'{"id":null}',
            b'{"id":"1"}',
            b'{"id":1.0}',
            b'{"id":1e2}',
            b'{"id":true}',
        ]
        + [
            b'{"id":9223372036854775808}',
            b'{"id":[1]}',
            b'{"id":1,"id":"x"}',
            b'{"id":"x","created_at":"x"}',
        ],
        "bad_timestamp": [
            b'{"id":1,"created_at":%s}' % value
            for value in (b'""', b"0", b"{}", b'"2023-02-29 00:00:00"')
        ]
        + [
            b'{"id":1,"updated_at":"2024-01-01 00:00:00.5"}',
            b'{"id":1,"updated_at":["2024-01-01 00:00:00"]}',
        ],
        None: [
            b' \t{"id":-0}\r',
            b'{"id":"x","id":-9223372036854775808}',
            b'{"id":1,"created_at":null,"a\xff":1e999}',
        ],
    }
    lines_df = table(spark, LINE_SCHEMA, make_raw_line_rows(cases.values()))
    assert staging.copy_to_staging(lines_df, TICKET_LAYOUT, store).count() == len(
        cases[None]
    )
    expected = [
        (reason, line) for reason, lines in cases.items() if reason for line in lines
    ]
    assert_rows(store.latest(REJECTED).select("reason", "raw_line"), expected)


def test_line_length_and_nesting_depth_do_not_cause_rejection(spark, store):
    oversized_fields = [
        b'"body":"%s"' % (b"x" * 21_000_000),
        b'"deep":' + b'{"a":[' * 20_000 + b"]}" * 20_000,
        b'"number":' + b"9" * 5_000,
        b'"%s":null' % (b"k" * 60_000),
    ]
    valid = [
        b'{"id":%d,"details":{"tags":["[{\\"",2]},%s}' % pair
        for pair in enumerate(oversized_fields)
    ]
    # Synthetic lines that are intentionally invalid.
    invalid = [
        valid[2] + b"{}",
        valid[2][:-1] + b"]",
        valid[2].replace(b",2]", b",NaN]"),
        valid[2].replace(b"2,", b'"2",', 1),
    ]
    lines_df = table(spark, LINE_SCHEMA, make_raw_line_rows([valid, invalid]))
    staged_df = staging.copy_to_staging(lines_df, TICKET_LAYOUT.uncut(), store).select(
        "id", length("body"), "first_tag"
    )
    assert_rows(staged_df, [(n, None if n else 21_000_000, '[{"') for n in range(4)])
    assert_rows(
        store.latest(REJECTED).select("reason"), [("bad_json",)] * 3 + [("bad_id",)]
    )
    assert (
        audits.detect_schema_drift(lines_df, TICKET_LAYOUT)
        .filter("null_count = 1")
        .first()
        .field
        == "k" * 60_000
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_feed_uses_custom_timestamp_format_and_replacement_character(spark, tmp_path):
    fields = Field("id", "bigint"), Field("at", "timestamp_ntz"), Field("note")
    layout = Layout(fields, "id", "dd/MM/yyyy HH:mm:ss", "$")
    target = WarehouseTable(spark, str(tmp_path), "notes")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "a.json").write_bytes(
        b'{"id":1,"at":"10/03/2024 02:30:00","note":"caf\xe9 ^  "}\n{"id":0}\n'
    )
    for _ in range(2):
        assert_rows(
            load_feed(str(feed_dir), layout, target),
            [(1, datetime(2024, 3, 10, 2, 30), "caf$ ^")],
        )
    (feed_dir / "b.json").write_bytes(
        b'{"id":2}\n{"id":3,"at":"2024-03-10 02:30:00"}\n{"id":4,"at":"30/02/2024 00:00:00"}'
    )
    with pytest.raises(LoadError, match="2 lines"):
        load_feed(str(feed_dir), layout, target)
    assert_rows(
        target.store.latest(REJECTED).select("reason"), [("bad_timestamp",)] * 2
    )
    assert target.rows().count() == 1 and target.staged().isEmpty()


def test_backfill_inserts_each_missing_key_once_without_lowering_watermark(
    spark, tmp_path
):
    daily_lines = [
        [to_json_line(id=3), b"cut"],
        [to_json_line(id=9)],
        [to_json_line(id=4), to_json_line(id=4), to_json_line(id=9)],
    ]
    lines_df = table(spark, LINE_SCHEMA, make_raw_line_rows(daily_lines))
    target = WarehouseTable(spark, str(tmp_path), "tickets")
    missing_rows = [(3, 0, "rolled_back"), (4, 4, "late")]
    assert_rows(
        backlog.find_missing_rows(lines_df, TICKET_LAYOUT, TICKET_VERSION).select(
            "id", "line_id", "cause"
        ),
        missing_rows,
    )
    for _ in range(2):
        backlog.merge_backlog(lines_df, TICKET_LAYOUT, target)
        backfilled_df = backlog.backfill_missing_rows(
            lines_df, TICKET_LAYOUT, TICKET_VERSION, target
        )
        assert_rows(
            backfilled_df.select("id", "line_id", "origin"),
            [(9, 2, "daily"), *missing_rows],
        )


def test_merge_history_handles_out_of_order_and_reprocessed_days(spark, store):
    states = [("open", 1), ("open", 1), ("open", "1"), ("open", 1.5), ("open", 1)]
    lines_df = table(
        spark,
        LINE_SCHEMA,
        make_raw_line_rows(
            [to_json_line(id=1, status=status, priority=p)] for status, p in states
        ),
    )
    for days in ("1, 5", "2, 3, 4", "3"):
        batch_df = lines_df.filter(f"day(event_date) IN ({days})")
        versions_df = history.merge_history(
            batch_df, HISTORY_LAYOUT, TICKET_VERSION, TRACKED_COLUMNS, store
        )
    periods_df = versions_df.select(
        "version_no", "priority", day("valid_from"), day("valid_to")
    )
    assert_rows(periods_df, [(1, 1, 1, 3), (2, None, 3, 5), (3, 1, 5, None)])
    assert store.appended(history.DAILY_STATES).count() == len(states)


def test_layout_applies_json_paths_types_and_widths(spark, store):
    fields = (
        Field("no", "int", "$.meta.no"),
        Field("price", "decimal(4,2)"),
        Field("a tag", path="$.tags[1]", width=2),
    )
    layout = Layout(fields, "no")
    lines = [
        b'{"meta":{"no":1},"price":1.5,"tags":["a","b c"]}',
        b'{"meta":{"no":2},"price":100}',
        b'{"meta":{"no":3000000000}}',
    ]
    staged_df = staging.copy_to_staging(
        table(spark, "raw_line binary", [(line,) for line in lines]), layout, store
    )
    assert_rows(staged_df, [(1, Decimal("1.50"), "b")])
    assert_rows(store.latest(REJECTED), [("bad_value", lines[1]), ("bad_id", lines[2])])


def test_rejects_layout_field_that_collides_with_input_column(odd_lines):
    with pytest.raises(ValueError, match="event_date"):
        staging.parse_lines(
            odd_lines, Layout((Field("id", "bigint"), Field("event_date")))
        )


def test_each_line_is_parsed_once(odd_lines):
    plan = get_physical_plan(
        staging.filter_loadable(staging.build_staging_rows(odd_lines, TICKET_LAYOUT))
    )
    assert plan.count("parseJson(concat(") == plan.count("read_lines(") == 1


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    lines_df = table(
        spark,
        LINE_SCHEMA,
        make_raw_line_rows([[b'{"id":1,"a":1,"a":null,"A":null,"A":2}']]),
    )
    drift_df = audits.detect_schema_drift(lines_df, TICKET_LAYOUT).select(
        "field", "line_count", "null_count"
    )
    assert_rows(drift_df, [("id", 1, 0), ("a", 1, 1), ("A", 1, 0)])


def test_merge_backlog_is_idempotent_and_reports_rolled_back_days(
    spark, odd_lines, tmp_path
):
    target = WarehouseTable(spark, str(tmp_path), "tickets")
    backlog.merge_backlog(
        odd_lines.filter("day(event_date) <= 3"), TICKET_LAYOUT, target
    )
    for _ in range(2):
        merged_df = backlog.merge_backlog(odd_lines, TICKET_LAYOUT, target)
        assert_rows(merged_df.select("id"), [(5,), (5,), (9,), (10,), (50,)])
    assert_rows(
        target.store.latest(backlog.ROLLED_BACK),
        [(date(2024, 11, 1), 2, 1), (date(2024, 11, 4), 3, 2)],
    )
    assert_rows(
        target.store.latest(REJECTED).select("reason"),
        [("bad_json",), ("bad_id",), ("bad_timestamp",)],
    )
    assert target.staged().isEmpty()


def test_daily_load_log_records_elapsed_time(odd_lines, store):
    backlog.write_daily_load_log(odd_lines, TICKET_LAYOUT, store)
    run = store.latest(RUN_LOG).first()
    assert run.elapsed_seconds == (run.ended_at - run.started_at).total_seconds() > 0


def test_upsert_is_idempotent(spark, store):
    source_df = table(spark, TICKET_SCHEMA, EDGE_CASE_TICKETS)
    first_run_df = upsert.upsert(source_df, store)
    assert_rows(
        upsert.upsert(source_df, store), first_run_df.withColumn("outcome", lit("kept"))
    )


def test_runs_are_logged_and_empty_run_leaves_data_unchanged(spark, tmp_path):
    root = str(tmp_path)
    for run_date, max_id in ((MONDAY, 2), (MONDAY, 3), (TUESDAY, 3)):
        run_incremental(spark, [make_numbers_source(spark, max_id)], root, run_date)
    expected = [(MONDAY, 1), (MONDAY, 2), (MONDAY, 3)]
    assert_rows(
        IncrementalTableLoader(spark, make_numbers_source(spark, 3), root).main_table(),
        expected,
    )
    assert_rows(read_archived_ids(spark, root), expected)
    run_log_df = (
        Store(spark, f"{root}/runs").appended(RUN_LOG).filter("elapsed_seconds > 0")
    )
    assert_rows(
        run_log_df.select("run_date", "fetched"),
        [(MONDAY, 2), (MONDAY, 1), (TUESDAY, 0)],
    )


@pytest.mark.parametrize(
    "stop_at",
    [(WarehouseTable, "stage"), (Store, "commit"), (WarehouseTable, "clear_staging")],
    ids=lambda target: target[1],
)
def test_interrupted_run_resumes_next_day(spark, tmp_path, monkeypatch, stop_at):
    def simulate_crash(*_args, **_kwargs):
        raise SystemExit("stopped")

    root = str(tmp_path)
    run_incremental(spark, [make_numbers_source(spark, 1)], root, MONDAY)
    with monkeypatch.context() as patch, pytest.raises(SystemExit, match="stopped"):
        patch.setattr(*stop_at, simulate_crash)
        run_incremental(spark, [make_numbers_source(spark, 3)], root, MONDAY)
    loader = IncrementalTableLoader(spark, make_numbers_source(spark, 4), root)
    assert loader.main_table().count() == (3 if stop_at[1] == "clear_staging" else 1)

    assert loader.run(TUESDAY) == 1
    expected = [(MONDAY, 1), (MONDAY, 2), (MONDAY, 3), (TUESDAY, 4)]
    assert_rows(loader.main_table(), expected)
    assert_rows(read_archived_ids(spark, root), expected)
    assert loader.target.staged().isEmpty()


def test_single_invalid_value_rolls_back_batch(spark, tmp_path):
    source_df = spark.range(1, 4).withColumn("size", col("id") * 50)
    tinyint_source = Source(
        "numbers",
        source_df,
        layout=Layout((Field("id", "bigint"), Field("size", "tinyint"))),
    )
    with pytest.raises(LoadError, match="1 lines"):
        run_incremental(spark, [tinyint_source], str(tmp_path), MONDAY)
    loader = IncrementalTableLoader(spark, Source("numbers", source_df), str(tmp_path))
    assert loader.main_table().isEmpty()
    assert_rows(
        loader.target.store.latest(REJECTED),
        [(MONDAY, "bad_value", b'{"id":3,"size":150}')],
    )
    loader.run(TUESDAY)
    assert_rows(loader.main_table().drop(LOADED_ON), source_df)


@pytest.mark.parametrize(
    "in_order, last", [(True, ("skipped", 0, 0, 0)), (False, ("loaded", 2, 2, 2))]
)
def test_failed_run_logs_status_of_every_table(spark, tmp_path, in_order, last):
    def fail_validation(_staged_df):
        raise ValueError("too few rows")

    source_a, source_b, source_c = (
        Source(name, spark.range(1, 3), check=fail_validation if name == "b" else None)
        for name in "abc"
    )
    with pytest.raises(LoadError, match="b failed: too few rows"):
        run_incremental(
            spark, [source_a, source_b, source_c], str(tmp_path), MONDAY, in_order
        )
    run_log_df = Store(spark, f"{tmp_path}/runs").appended(RUN_LOG)
    assert_rows(
        run_log_df.select(
            "table_name",
            "status",
            "fetched",
            "appended",
            "mark_after",
            "failed_step",
            "error",
        ),
        [
            ("a", "loaded", 2, 2, 2, None, None),
            ("b", "failed", 2, 0, 0, "staging", "too few rows"),
            ("c", *last, None, None),
        ],
    )
    assert (
        IncrementalTableLoader(spark, source_b, str(tmp_path)).target.staged().isEmpty()
    )


def test_long_string_is_preserved_after_source_drops_column(spark, tmp_path):
    long_string_source = Source(
        "numbers",
        spark.range(1, 2).withColumn(
            "details", repeat(lit("x"), col("id") * 21_000_000)
        ),
    )
    for source in (
        long_string_source,
        make_numbers_source(spark, 2),
        make_numbers_source(spark, 3),
    ):
        loader = IncrementalTableLoader(spark, source, str(tmp_path))
        loader.run(MONDAY)
    assert_rows(
        loader.main_table().select("id", length("details")),
        [(1, 21_000_000), (2, None), (3, None)],
    )


def test_all_column_types_round_trip_through_archive(spark, tmp_path):
    source_df = spark.sql(
        """SELECT 1 AS id, true AS flag, 0.1D AS ratio, 1e300 AS huge, DATE '2024-02-29' AS event_date, X'00FF' AS bin,
                  TIMESTAMP '2024-11-03 06:30:00Z' AS instant, array(1, NULL) AS list, struct('a' AS b) AS nested,
                  map('k', 1) AS pairs, 12345678901234567890.123456789BD AS exact, ' text' AS `odd.name`"""
    )
    loader = IncrementalTableLoader(
        spark, Source("everything", source_df), str(tmp_path)
    )
    loader.run(MONDAY)
    assert loader.main_table().drop(LOADED_ON).dtypes == source_df.dtypes
    assert_rows(loader.main_table().drop(LOADED_ON), source_df)
