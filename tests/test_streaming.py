"""Test streaming jobs against batch results with out-of-order data, duplicate delivery, restarts and batch replays."""

import os
import random
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tallyhouse.plans.load import sql as load_sql
from tallyhouse.plans.load.staging import REJECTED
from tallyhouse.plans.load.tickets import TICKET_LAYOUT, TICKET_VERSION
from tallyhouse.plans.load.warehouse import MAIN
from tallyhouse.plans.rental.actions import classify_actions
from tallyhouse.plans.rental.ledger import read_current_tables
from tallyhouse.plans.rental.tables import REFUSED, RENTALS
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import credit, landed, rental, revenue
from tallyhouse.streaming.credit import UPLOAD_SCHEMA
from tallyhouse.streaming.landed import LINE_SCHEMA
from tallyhouse.streaming.rental import ACTION_SCHEMA
from tallyhouse.streaming.revenue import CHARGE_SCHEMA
from tests import credit_by_hand
from tests.charge_rows import make_edge_case_charges
from tests.credit_by_hand import AS_OF
from tests.credit_files import message, make_edge_case_uploads, report
from tests.rental_by_hand import (
    RUN_TIME,
    SCHEMAS,
    ReferenceRentalService,
    assert_same_state,
    make_initial_tables,
    make_random_tables,
)
from tests.support import assert_matches_sql, assert_rows, table, write_tables
from tests.ticket_rows import EDGE_CASE_LINES, to_json_line


def shuffle_into_batches(rows, num_batches=3):
    shuffled = random.Random(0).sample(list(rows), len(rows))
    return [shuffled[i::num_batches] for i in range(num_batches)]


@pytest.fixture
def deliver(spark, store, tmp_path, monkeypatch):
    """Run a job after writing each input batch. The second run fails right after committing, forcing a batch replay."""
    landing_dir = str(tmp_path / "landing")
    original_commit = store.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("stopped")

    def run_batches(schema, batches, job):
        for batch_index, rows in enumerate(batches):
            table(spark, schema, rows).coalesce(2).write.mode("append").parquet(
                landing_dir
            )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="stopped"
                ):
                    patch.setattr(store, "commit", commit_then_fail)
                    job(stream_table(spark, landing_dir, schema))
            job(stream_table(spark, landing_dir, schema))
        job(stream_table(spark, landing_dir, schema))
        assert len(list(Path(store.path).glob("0*"))) == len(batches)

    return run_batches


def test_each_upload_is_converted_exactly_once(spark, store, deliver):
    deliver(
        UPLOAD_SCHEMA,
        shuffle_into_batches(make_edge_case_uploads()),
        lambda df: credit.stream_documents(df, store, AS_OF),
    )
    uploads = [
        credit_by_hand.Upload(row)
        for row in table(spark, UPLOAD_SCHEMA, make_edge_case_uploads()).collect()
    ]
    assert_rows(
        credit.read_upload_receipts(store), credit_by_hand.upload_receipts(uploads)
    )
    assert_rows(
        credit.read_latest_documents(store).drop("uploaded_at"),
        credit_by_hand.credit_report_documents(uploads),
    )


def test_streamed_documents_can_be_partitioned_by_name(spark, store, deliver):
    uploads = [(1, "lender", "a/one.xml", datetime(2024, 1, 1), report(message("AD")))]
    deliver(
        UPLOAD_SCHEMA,
        [uploads],
        lambda df: credit.stream_documents(df, store, AS_OF, file_per_name=True),
    )
    assert [path.parent.name for path in Path(store.path).rglob("*.json")] == [
        "name=one"
    ]
    assert_rows(credit.read_latest_documents(store).select("messages"), [({"AD": 1},)])


def test_late_file_with_month_old_mtime_is_processed_exactly_once(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    for days_ago in (0, 30):
        charge = {
            "charge_id": days_ago,
            "charge_date": datetime(2024, 1, 1, 20),
            "charge_type": "type1",
        }
        table(spark, CHARGE_SCHEMA, [charge]).write.parquet(f"{landing_dir}/{days_ago}")
        for path in landing_dir.glob(f"{days_ago}/*"):
            os.utime(path, (time.time() - days_ago * 86_400,) * 2)
        for _ in range(2):
            revenue.stream_daily_revenue(
                stream_table(spark, str(landing_dir), CHARGE_SCHEMA), store
            )
    assert_rows(store.latest(revenue.DAILY).select("orders"), [(2,)])


def test_redelivered_charges_are_deduplicated(store, deliver):
    batches = [
        *shuffle_into_batches(make_edge_case_charges()),
        [{"loaded_at": datetime(2024, 1, 1)}],
    ]
    deliver(CHARGE_SCHEMA, batches, lambda df: revenue.stream_hourly_revenue(df, store))
    hourly_amounts = {}
    for _, charged_at, amount, charge_type in {
        row[:4]
        for row in make_edge_case_charges()
        if None not in (row[0], row[1], row[3])
    }:
        hourly_amounts.setdefault(
            (charged_at.replace(minute=0, second=0, microsecond=0), charge_type), []
        ).append(amount or 0)
    assert_rows(
        store.latest(revenue.HOURLY),
        [(*key, len(amounts), sum(amounts)) for key, amounts in hourly_amounts.items()],
    )


def test_older_version_never_overwrites_newer_version(spark, store, deliver, tmp_path):
    extreme_key_lines = [
        (100 + n, EDGE_CASE_LINES[0][1], to_json_line(id=key))
        for n, key in enumerate([2**30, 2**63 - 1, -(2**63)])
    ]
    layout = TICKET_LAYOUT.narrowed_to("status").uncut()
    batches = [
        extreme_key_lines,
        *shuffle_into_batches(EDGE_CASE_LINES),
        EDGE_CASE_LINES[4:6],
    ]
    deliver(
        LINE_SCHEMA,
        batches,
        lambda df: landed.stream_latest_versions(df, layout, TICKET_VERSION, store),
    )

    data_dir = write_tables(
        tmp_path,
        landed_ticket_lines=table(
            spark, LINE_SCHEMA, EDGE_CASE_LINES + extreme_key_lines
        ),
    )
    tickets_df = landed.read_latest_versions(store, layout.key, TICKET_VERSION)
    assert_matches_sql(
        tickets_df,
        f"SELECT {', '.join(tickets_df.columns)} FROM ({load_sql.LATEST_LANDED_TICKETS})",
        data_dir,
    )
    assert store.appended(REJECTED).count() == 3
    assert 1 < len(store.folders(MAIN)) < len(batches)


def test_single_line_batch_writes_one_change_row(store, deliver):
    day = EDGE_CASE_LINES[0][1]
    layout = TICKET_LAYOUT.narrowed_to("status")
    batches = [
        [(n, day, to_json_line(id=n)) for n in range(5_000)],
        [(5_000, day, to_json_line(id=7, status="closed"))],
    ]
    deliver(
        LINE_SCHEMA,
        batches,
        lambda df: landed.stream_latest_versions(df, layout, TICKET_VERSION, store),
    )
    assert len(store.folders(MAIN)) == store.appended(f"{MAIN}_changes").count() == 1
    status_counts_df = (
        landed.read_latest_versions(store, layout.key, TICKET_VERSION)
        .groupBy("status")
        .count()
    )
    assert_rows(status_counts_df, [(None, 4_999), ("closed", 1)])


def test_single_action_batch_writes_one_posting_without_reading_rentals(
    spark, store, deliver
):
    open_rentals_df = table(
        spark, SCHEMAS["rentals"], [(n, n, 7, None, None, None) for n in range(5_000)]
    )
    batches = [
        [(n, n, 7, 1, RUN_TIME) for n in range(5_000)],
        [(5_000, 9, 7, 1, RUN_TIME)],
    ]
    first_run_rentals = iter([open_rentals_df])
    deliver(
        ACTION_SCHEMA,
        batches,
        lambda df: rental.stream_postings(df, next(first_run_rentals, None), store),
    )
    assert (
        len(store.folders(rental.POSTINGS))
        == store.appended(f"{rental.POSTINGS}_changes").count()
        == 1
    )
    assert_rows(
        rental.read_current_postings(store).groupBy("losses").count(),
        [(1, 4_999), (2, 1)],
    )


def test_actions_are_applied_in_received_order(spark, store, deliver):
    tables = make_random_tables(spark, seed=4)
    actions_df = tables["rental_actions"]
    rentals_df = tables["rentals"]
    deliver(
        ACTION_SCHEMA,
        shuffle_into_batches(actions_df.collect()),
        lambda df: rental.stream_postings(df, rentals_df, store),
    )

    classified_df = classify_actions(actions_df, rentals_df)
    expected_groups = classified_df.filter("outcome != 'not_held'").groupBy(
        "member_id", "dvd_id"
    )
    assert_rows(
        rental.read_current_postings(store),
        expected_groups.agg(
            expr("min(received_at) FILTER (WHERE outcome = 'returned')"),
            expr("count_if(outcome = 'lost')"),
            expr("count_if(outcome = 'already_returned')"),
        ),
    )
    assert_rows(store.appended(REFUSED), classified_df.filter("outcome = 'not_held'"))


@pytest.mark.parametrize("rewrite_every", [2, 9])
def test_refills_use_state_from_previous_batch(spark, store, deliver, rewrite_every):
    tables = make_random_tables(spark, seed=5)
    service = ReferenceRentalService(tables)
    initial_tables = make_initial_tables(tables)
    batches = [service.actions[:90], service.actions[90:170], service.actions[170:]]
    for batch in batches:
        service.process(batch)
    batches[2] += service.actions[:170:3]
    deliver(
        ACTION_SCHEMA,
        batches,
        lambda df: rental.stream_refills(
            df, initial_tables, store, RUN_TIME, rewrite_every
        ),
    )
    assert len(store.folders(RENTALS)) == 3 // rewrite_every
    assert_same_state(store, service, read_current_tables(initial_tables, store))
