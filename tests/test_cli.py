"""Test that each job runs from the CLI and writes its output table."""

import json
import shutil
import uuid

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.load.config import read_sources
from tallyhouse.sources.store import Store
from tests.credit_files import report
from tests.support import assert_rows, get_data_folder


@pytest.fixture
def tables():
    return get_data_folder("sf0.001")


@pytest.mark.parametrize(
    "job, source, options, written",
    [
        ("landed-load", "landed_ticket_lines", "", "support_tickets/main"),
        ("landed-repair", "landed_ticket_lines", "", "support_tickets/repair_list"),
        ("landed-history", "landed_ticket_lines", "--tracked status", "history"),
        ("landed-stream", "landed_ticket_lines", "", "main"),
        (
            "invoice-model",
            "invoices",
            "--discounts {}/invoice_discounts.parquet --table models.billed",
            "billed",
        ),
        (
            "invoice-refresh",
            "invoices",
            "--discounts {}/invoice_discounts.parquet",
            "invoice_model",
        ),
        (
            "revenue-alert",
            "revenue_charges",
            "--run-time 2024-11-04T16:00 --zone UTC --goal 9",
            "outbox",
        ),
        ("revenue-daily-stream", "revenue_charges", "", "daily_revenue"),
        ("revenue-hourly-stream", "revenue_charges", "", "hourly_revenue"),
        (
            "rental-actions",
            "rental_actions",
            "--tables {} --run-time 2024-12-31T23:00",
            "new_rentals",
        ),
        ("rental-posting-stream", "rental_actions", "--tables {}", "postings"),
        ("rental-refill-stream", "rental_actions", "--tables {}", "new_rentals"),
    ],
)
def test_job_writes_output_table(
    spark, tables, tmp_path, job, source, options, written
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    shutil.copyfile(f"{tables}/{source}.parquet", landing_dir / "rows.parquet")
    main(
        [
            job,
            str(landing_dir),
            str(output_dir),
            *(option.format(tables) for option in options.split()),
        ]
    )
    subdir, _, table_name = written.rpartition("/")
    assert not Store(spark, f"{output_dir}/{subdir}").latest(table_name).isEmpty()


@pytest.mark.parametrize(
    "job, option", [("credit-documents", "--xml-files"), ("credit-folder", "--publish")]
)
def test_writes_documents_from_xml_files(spark, tmp_path, job, option):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "one.xml").write_text(report())
    main(
        [
            job,
            str(tmp_path / "inbox"),
            str(tmp_path / "output"),
            option,
            "--as-of",
            "2025-01-01",
        ]
    )
    assert_rows(
        spark.read.json(f"{tmp_path}/output/*/documents").select("doc_name"), [("one",)]
    )


def test_incremental_load_from_config_and_reload_from_archive(
    spark, tmp_path, monkeypatch
):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    spark.range(1, 4).write.jdbc(url, "counts")
    spark.range(1, 3).toDF("no").write.parquet(f"{tmp_path}/numbers")
    # Dummy password for this test only.
    monkeypatch.setenv("SOURCE_PASSWORD", "not-a-secret")
    jdbc_config = {
        "url": url,
        "key": '"id"',
        "options_from_env": {"password": "SOURCE_PASSWORD"},
    }
    sources_path = tmp_path / "sources.json"
    layout_path = tmp_path / "layout.json"
    parquet_source = {"name": "numbers", "key": "no", "parquet": f"{tmp_path}/numbers"}
    sources_path.write_text(
        json.dumps([{"name": "counts", "database": jdbc_config}, parquet_source])
    )
    layout_path.write_text(
        json.dumps(
            {"key": "n", "fields": [{"name": "n", "type": "int", "path": "$.no"}]}
        )
    )

    main(
        [
            "incremental-load",
            str(sources_path),
            str(tmp_path),
            "--run-date",
            "2025-01-01",
        ]
    )
    assert Store(spark, f"{tmp_path}/warehouse/counts").appended("main").count() == 3
    assert "not-a-secret" not in repr(read_sources(spark, str(sources_path)))

    options = ["--archive", "--table", "numbers", "--layout", str(layout_path)]
    main(["landed-load", f"{tmp_path}/archive", f"{tmp_path}/rebuilt", *options])
    assert_rows(
        Store(spark, f"{tmp_path}/rebuilt/numbers").appended("main").select("n"),
        [(1,), (2,)],
    )
