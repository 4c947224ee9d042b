"""Tests for the revenue jobs using reference SQL and handwritten daily charges."""

import math
import statistics
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.revenue import customers, duplicates, forecast, queries, sql
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.revenue import CHARGE_SCHEMA
from tests.charge_rows import make_edge_case_charges
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_queries,
    table,
    write_tables,
)

SQL_BY_QUERY = {
    queries.revenue_duplicate_charges: sql.DUPLICATE_CHARGES,
    queries.revenue_top_customers: sql.TOP_CUSTOMERS,
    queries.revenue_customer_running_total: sql.CUSTOMER_RUNNING_TOTAL,
}


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("revenue"),
        revenue_charges=table(spark, CHARGE_SCHEMA, make_edge_case_charges()),
    )


@pytest.fixture(scope="module", params=["odd_folder", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_queries(spark, folder, SQL_BY_QUERY)


def make_recurring_charges(spark, charges):
    rows = [
        {
            "charge_id": charge_id,
            "charge_date": charge_date,
            "revenue": amount,
            "charge_type": "type1",
        }
        for charge_id, charge_date, amount in charges
    ]
    return table(spark, CHARGE_SCHEMA, rows)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(folder, results, query):
    assert_matches_sql(results[query].result(), SQL_BY_QUERY[query], folder)


def test_deduplicates_by_charge_id_and_keeps_null_id_rows(spark, odd_folder, store):
    charges_df = read_table(spark, odd_folder, "revenue_charges")
    excess_revenue = (
        duplicates.remove_duplicates(charges_df, store)
        .agg(F.sum("excess_revenue"))
        .first()[0]
    )
    facts_df = store.latest(duplicates.FACTS)
    assert facts_df.exceptAll(charges_df).isEmpty()
    assert_rows(
        facts_df.filter("charge_id IS NULL"), charges_df.filter("charge_id IS NULL")
    )
    assert_rows(
        facts_df.select("charge_id").dropna(),
        charges_df.select("charge_id").dropna().distinct(),
    )
    assert (
        facts_df.agg(F.sum("revenue")).first()[0] + excess_revenue
        == charges_df.agg(F.sum("revenue")).first()[0]
    )


def test_sliced_lifetime_revenue_matches_sql_for_high_volume_customer(
    spark, odd_folder, as_if_large
):
    charges_df = read_table(spark, odd_folder, "revenue_charges")
    result_df = customers.with_lifetime_revenue(
        charges_df, large_share=0.02, large_rows=1
    )
    assert_matches_sql(result_df, sql.CUSTOMER_RUNNING_TOTAL, odd_folder)


@pytest.mark.parametrize(
    "history, expected",
    [([], 0), ([5], 5), ([5, 5, 5], 5), ([-5, -6], 0), ([0, None], 0)],
)
def test_forecast_with_short_history_ignores_charges_in_forecast_period(
    spark, history, expected
):
    charges = [
        (1, datetime(2024, 1, day, 20), amount) for day, amount in enumerate(history, 1)
    ]
    charges += [
        (1, datetime(2024, 1, 20, 20), 10**6),
        (1, datetime(2024, 2, 1, 20), 10**6),
    ]
    period = (date(2024, 2, 1), date(2024, 2, 2))
    spike_date = date(2024, 1, 20)
    result_df = forecast.forecast_revenue(
        make_recurring_charges(spark, charges), *period, one_offs=[spike_date]
    )
    assert [math.isclose(row.expected, expected) for row in result_df.collect()] == [
        True,
        True,
    ]
