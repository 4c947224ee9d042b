"""Boundary condition tests for the reports, with manually calculated expected rows."""

from calendar import timegm
from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest

from tallyhouse.plans.invoice import billing, checks, model, subscriptions
from tallyhouse.plans.rental import queues, stock
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.revenue import CHARGE_SCHEMA
from tests.rental_by_hand import SCHEMAS
from tests.support import assert_rows, table

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def rows_of(spark, sample):
    """Return a factory that builds a DataFrame from dicts using a sample table's schema."""
    return lambda table_name, rows: table(
        spark, read_table(spark, sample, table_name).schema.toDDL(), rows
    )


def to_epoch_seconds(*datetime_parts):
    return timegm(datetime(*datetime_parts).timetuple())


def make_charges(spark, rows):
    columns = ("charge_date", "revenue", "loaded_at")
    return table(
        spark,
        CHARGE_SCHEMA,
        [dict(zip(columns, row), charge_id=1, charge_type="type1") for row in rows],
    )


def test_aging_buckets_end_on_days_0_30_60_and_90(rows_of):
    boundary_epochs = [
        to_epoch_seconds(2025, 1, 1) - days * 86_400 - offset
        for days in (0, 30, 60, 90)
        for offset in (0, 1)
    ]
    outstanding = [
        {"id": str(n), "due_date": epoch, "amount_due": 100 << n}
        for n, epoch in enumerate([*boundary_epochs, None])
    ]
    excluded = [
        {"id": "void", "status": "voided", "amount_due": 1},
        {"id": "credit", "amount_due": -1},
    ]
    aging_df = billing.compute_receivables_aging(
        rows_of("invoices", outstanding + excluded), date(2025, 1, 1)
    )
    assert_rows(
        aging_df, [("unknown", "unknown", 9, 511, 1 + 256, 2 + 4, 8 + 16, 32 + 64, 128)]
    )


def test_reconciliation_tolerance_is_one_cent(spark, rows_of):
    amounts = {"a": "9.99", "b": "10.00", "c": "10.02", "d": "10.03", "stray": "1.00"}
    invoices = [
        {"id": invoice_id, "amount_paid": 2_001, "exchange_rate": Decimal("0.5")}
        for invoice_id in "abcde"
    ]
    charges_df = table(
        spark,
        CHARGE_SCHEMA,
        [
            {"invoice_id": invoice_id, "revenue": Decimal(x)}
            for invoice_id, x in amounts.items()
        ],
    )
    findings_df = checks.reconcile_with_charges(
        rows_of("invoices", invoices), charges_df
    ).select("invoice_id", "finding", "paid")
    expected = {"a": "undercharged", "d": "overcharged", "e": "no_charge"}
    assert_rows(
        findings_df,
        [
            *((*pair, Decimal("10.01")) for pair in expected.items()),
            ("stray", "unknown_invoice", None),
        ],
    )


def test_churn_is_reported_only_through_last_billing_month(rows_of):
    billing_rows = [
        ("stays", 1, 500),
        ("stays", 2, 500),
        ("stays", 3, 300),
        ("leaves", 2, 700),
        ("back", 1, 100),
        ("back", 3, 200),
    ]
    defaults = {"recurring": True, "currency_code": "USD"}
    invoices = [
        dict(
            defaults,
            subscription_id=sub_id,
            invoice_date=to_epoch_seconds(2024, month + 1, 1) - 1,
            sub_total=cents,
        )
        for sub_id, month, cents in billing_rows
    ]
    movements_df = subscriptions.compute_recurring_movements(
        rows_of("invoices", invoices)
    )
    assert_rows(
        movements_df.selectExpr(
            "month(billing_month)", "movement", "subscriptions", "amount_change"
        ),
        [
            (1, "new", 2, 6),
            *((2, "unchanged", 1, 0), (2, "new", 1, 7), (2, "churn", 1, -1)),
            *(
                (3, "contraction", 1, -2),
                (3, "churn", 1, -7),
                (3, "reactivation", 1, 2),
            ),
        ],
    )


def test_refresh_drops_coupon_resynced_with_different_entity_type(rows_of, store):
    march = datetime(2024, 3, 1)
    june = datetime(2024, 6, 1)
    invoices_df = rows_of("invoices", [{"id": "a", "_fivetran_synced": march}])
    for since, synced_at, entity_type, expected_discount in (
        (None, march, "document_level_coupon", 5),
        (june, june, "other", None),
    ):
        coupon = {
            "invoice_id": "a",
            "entity_id": "X",
            "entity_type": entity_type,
            "amount": 500,
            "_fivetran_synced": synced_at,
        }
        refreshed_df = model.refresh_model(
            invoices_df, rows_of("invoice_discounts", [coupon]), store, since
        )
        assert_rows(
            refreshed_df.select("discount", "refreshed"), [(expected_discount, False)]
        )


def test_return_and_shipment_at_same_timestamp_do_not_overlap(spark):
    jan_1, jan_2, jan_3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    intervals = [
        (7, jan_1, jan_2),
        (7, jan_2, jan_3),
        (7, jan_2, jan_2),
        (8, jan_1, jan_2 + ONE_MICROSECOND),
        (8, jan_2, None),
    ]
    rentals_df = table(
        spark,
        SCHEMAS["rentals"],
        [
            (n, 1, dvd_id, None, *interval)
            for n, (dvd_id, *interval) in enumerate(intervals)
        ],
    )
    assert_rows(
        stock.compute_peak_copies_out(rentals_df), [(7, 2, 1, jan_1), (8, 2, 2, jan_2)]
    )


@pytest.mark.parametrize(
    "large_share", [0, 0.3, 1], ids=["all large", "one large", "none large"]
)
def test_edge_case_rental_peaks_are_independent_of_skew_threshold(
    spark, as_if_large, large_share
):
    jan_1, jan_2, jan_3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    valid_rows = [(7, jan_2, jan_3), (7, jan_1, jan_2)] * 2 + [
        (8, jan_1, jan_2 + ONE_MICROSECOND),
        (8, jan_2, None),
    ]
    invalid_rows = [
        (None, jan_1, jan_2),
        (7, None, jan_2),
        (7, jan_2, jan_1),
        (9, None, None),
        (9, jan_2, jan_2),
    ]
    rentals_df = table(
        spark,
        SCHEMAS["rentals"],
        [
            (1, 1, dvd_id, None, *interval)
            for dvd_id, *interval in valid_rows + invalid_rows
        ],
    )
    assert_rows(
        stock.compute_peak_copies_out(rentals_df, large_share),
        [(7, 4, 2, jan_1), (8, 2, 2, jan_2)],
    )
    assert stock.compute_peak_copies_out(rentals_df.limit(0), large_share).isEmpty()


def test_peak_calculation_splits_only_skewed_titles(spark, as_if_large):
    day = datetime(2024, 1, 1)
    rentals_df = table(
        spark,
        SCHEMAS["rentals"],
        [(n, 1, min(n, 80), None, day, None) for n in range(100)],
    )
    with patch.object(
        stock, "running_totals", wraps=stock.running_totals
    ) as running_totals_spy:
        peaks_df = stock.compute_peak_copies_out(rentals_df)
    assert_rows(
        peaks_df, [(80, 20, 20, day), *((dvd_id, 1, 1, day) for dvd_id in range(80))]
    )
    assert_rows(
        running_totals_spy.call_args.args[0].select("dvd_id", "instant", "change"),
        [(80, day, 20)],
    )


def test_demand_is_unmet_only_when_it_exceeds_available_stock(spark):
    dvds_df = table(
        spark, SCHEMAS["dvds"], [(7, "Enough", 2, 0, 0), (8, "Owed", -1, 0, 0)]
    )
    queue_rows = [
        (1, 7, 1),
        (1, 7, 1),
        (1, 8, 1),
        (2, 9, None),
        (2, 7, 5),
        (3, 8, None),
        (3, 7, 0),
    ]
    assert_rows(
        queues.find_unmet_demand(
            table(spark, SCHEMAS["rental_queue"], queue_rows), dvds_df
        ),
        [(8, "Owed", 2, 1, 0, 1)],
    )
