"""Test the invoice jobs against reference SQL on sample tables and small edge case tables."""

import random
from calendar import timegm
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.dates import CALENDAR_END, SECONDS_PER_DAY
from tallyhouse.plans.invoice import billing, late_payment, model, queries, sql
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.streaming.revenue import CHARGE_SCHEMA
from tests.charge_rows import make_edge_case_charges
from tests.support import (
    assert_matches_sql,
    assert_quantile,
    assert_rows,
    run_queries,
    table,
    write_tables,
)

SQL_BY_QUERY = {
    queries.invoice_model_table: sql.MODEL_TABLE,
    queries.invoice_source_rows: sql.SOURCE_ROWS,
    queries.invoice_model_refresh: sql.MODEL_REFRESH,
    queries.invoice_quality_checks: sql.QUALITY_CHECKS,
    queries.invoice_charge_reconciliation: sql.CHARGE_RECONCILIATION,
    queries.invoice_coupon_performance: sql.COUPON_PERFORMANCE,
    queries.invoice_monthly_billing: sql.MONTHLY_BILLING,
    queries.invoice_receivables_aging: sql.RECEIVABLES_AGING,
    queries.invoice_recurring_movements: sql.RECURRING_MOVEMENTS,
    queries.invoice_cohort_retention: sql.COHORT_RETENTION,
}

NEW_YEAR_EPOCH = timegm(datetime(2025, 1, 1).timetuple())
EPOCHS = [
    NEW_YEAR_EPOCH - days * SECONDS_PER_DAY - offset
    for days in (0, 30, 31, 60, 61, 90, 150, 200)
    for offset in (0, 1)
]
EPOCH_COLUMNS = (
    "invoice_date",
    "generated_at",
    "due_date",
    "paid_at",
    "updated_at",
    "resource_version",
)

# Candidate values for the edge case tables, looked up by column name with a fallback to data type.
VALUES_BY_COLUMN = {
    **dict.fromkeys(EPOCH_COLUMNS, [None, -1, 10**15, *EPOCHS]),
    "customer_id": [None, "unknown", "big", "big", "big", "Big", *"abcdefg"],
    "subscription_id": [None, *"stuvwx"],
    "status": [None, "paid", "paid", "voided", "Voided"],
    "channel": [None, "web", "Web", "unknown"],
    "currency_code": [None, "USD", "USD", "EUR"],
    "invoice_id": ["inv1"] * 100 + [f"inv{n}" for n in range(200, 420)],
    "entity_id": [None, "", "SPRING", "spring"],
    "entity_type": [None, "document_level_coupon ", "Document_Level_Coupon"]
    + ["document_level_coupon"] * 7,
    "string": [None, "fixed"],
    "bigint": [None, 0, 1, -1, 50, 101, 101, 250, 10**15],
    "int": [None, 0, 30],
    "recurring": [None, False, True, True, True],
    "boolean": [None, True] + [False] * 5,
    "decimal(12,6)": [None, Decimal(1), Decimal("0.5"), Decimal("0.499999")],
    "timestamp_ntz": [datetime(2024, 1, 1)] * 3
    + [queries.FIRST_BUILD_TIME, datetime(2024, 12, 1)],
}


@pytest.fixture(scope="module")
def odd_folder(spark, sample, tmp_path_factory):
    rng = random.Random(0)

    def make_edge_case_table(table_name):
        columns = read_table(spark, sample, table_name).dtypes
        value_pools = [
            VALUES_BY_COLUMN.get(column) or VALUES_BY_COLUMN[dtype]
            for column, dtype in columns[1:]
        ]
        rows = [(f"inv{n}", *map(rng.choice, value_pools)) for n in range(400)]
        return table(spark, ", ".join(map(" ".join, columns)), rows)

    return write_tables(
        tmp_path_factory.mktemp("invoice"),
        invoices=make_edge_case_table("invoices"),
        invoice_discounts=make_edge_case_table("invoice_discounts"),
        revenue_charges=table(spark, CHARGE_SCHEMA, make_edge_case_charges()),
    )


@pytest.fixture(scope="module", params=["odd_folder", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_queries(spark, folder, SQL_BY_QUERY)


@pytest.fixture
def sources(spark, odd_folder):
    return read_tables(spark, odd_folder, "invoices", "invoice_discounts")


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(folder, results, query):
    assert_matches_sql(results[query].result(), SQL_BY_QUERY[query], folder)


def test_new_source_columns_pass_through(sources):
    invoices_df, discounts_df = sources
    joined_df = model.join_invoice_coupons(
        invoices_df.withColumn("region", lit("x")),
        discounts_df.withColumn("campaign", lit("y")),
    )
    assert {"region", "campaign"} <= set(joined_df.columns)


def test_rebuild_overwrites_target_table_and_respects_epoch_unit(spark, sources, store):
    invoices_df, discounts_df = sources
    model.rebuild_model(invoices_df, discounts_df, store, "billing.invoices")
    single_invoice_df = invoices_df.where("id = 'inv0'").withColumn(
        "invoice_date", lit(86_400_500).cast("bigint")
    )
    model.rebuild_model(
        single_invoice_df, discounts_df, store, "billing.invoices", epoch_unit="ms"
    )
    assert_rows(
        spark.table("billing.invoices").select("created_date"),
        [(datetime(1970, 1, 2, 0, 0, 0, 500_000),)],
    )


def test_incremental_refresh_matches_full_build_and_is_idempotent(sources, store):
    october = queries.FIRST_BUILD_TIME
    november = datetime(2024, 11, 1)
    for since, until in ((None, october), (october, november), (november, None)):
        refreshed_df = model.refresh_model(*sources, store, since, until)
    assert_rows(refreshed_df.drop("refreshed"), model.invoice_model(*sources))
    assert_rows(model.refresh_model(*sources, store, since=november), refreshed_df)


def test_days_to_pay_quantiles_are_within_rank_tolerance(spark, folder):
    days_by_group = defaultdict(list)
    for row in (
        billing.filter_active_invoices(read_table(spark, folder, "invoices"))
        .where("paid_at >= invoice_date")
        .collect()
    ):
        if row.net_term_days is not None:
            days_by_group[row.channel or "unknown", row.net_term_days].append(
                (row.paid_at - row.invoice_date) / SECONDS_PER_DAY
            )
    result = queries.invoice_days_to_pay_quantiles(spark, folder).collect()
    assert_rows(
        [row[:3] for row in result],
        [(*group, len(values)) for group, values in days_by_group.items()],
    )
    for row in result:
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}"], days_by_group[row[:2]], percentile / 100
            )


def test_late_payment_model_meets_auc_threshold_on_holdout(spark, sample):
    scored_pdf = queries.invoice_late_payment_model(spark, sample).toPandas()
    n_late = scored_pdf.late.sum()
    n_on_time = (~scored_pdf.late).sum()
    roc_auc = (
        scored_pdf.late_probability.rank()[scored_pdf.late].sum()
        - n_late * (n_late + 1) / 2
    ) / (n_late * n_on_time)
    assert roc_auc >= 0.68


@pytest.mark.parametrize("train_before", [datetime(1900, 1, 1), datetime(2024, 9, 1)])
def test_scores_every_holdout_invoice_without_label_leakage(sources, train_before):
    def predict(invoices_df):
        return late_payment.predict_late_payment(
            invoices_df, train_before, datetime(2025, 1, 1)
        )

    is_holdout = col("invoice_date").between(
        timegm(train_before.timetuple()), CALENDAR_END - 1
    )
    invoices_df = sources[0].withColumn(
        "channel", when(is_holdout, "unseen").otherwise(col("channel"))
    )
    scored_df = predict(invoices_df).where("late_probability BETWEEN 0 AND 1")
    due_df = billing.filter_active_invoices(invoices_df).where(
        is_holdout & (col("due_date") < NEW_YEAR_EPOCH)
    )
    assert_rows(
        scored_df.select("id", "late"),
        due_df.selectExpr("id", "paid_at IS NULL OR paid_at > due_date"),
    )
    masked_df = invoices_df.withColumn("paid_at", when(~is_holdout, col("paid_at")))
    assert_rows(predict(masked_df).drop("late"), scored_df.drop("late"))
