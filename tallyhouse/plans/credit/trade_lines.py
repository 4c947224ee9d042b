"""Extract codes and payment histories from a report's trade lines (credit accounts).

Per-report counts are computed within each row, so these aggregations need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    transform,
    try_element_at,
)

from tallyhouse.functions.arrays import value_counts
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import integer, coalesce_zero
from tallyhouse.functions.text import split_characters, non_empty, snake_case_name
from tallyhouse.plans.credit.reports import usable_reports
from tallyhouse.sources.store import Store

TRADE_LINES = "trade_lines"

LINE = "TradeLinePartition*"
HISTORY = "Tradeline/GrantedTrade/PayStatusHistory"

# Trade line elements that store a code as an abbreviation and a description.
CODED_ELEMENTS = (
    "Tradeline/AccountCondition",
    "Tradeline/AccountDesignator",
    "Tradeline/DisputeFlag",
    "Tradeline/IndustryCode",
    "Tradeline/OpenClosed",
    "Tradeline/PayStatus",
    "Tradeline/VerificationIndicator",
    "Tradeline/GrantedTrade/CreditType",
    "Tradeline/GrantedTrade/PaymentFrequency",
    "Tradeline/GrantedTrade/TermType",
    "Tradeline/GrantedTrade/WorstPayStatus",
)
CODES = {snake_case_name(path.rpartition("/")[2]): path for path in CODED_ELEMENTS}

TYPE_FIELD = f"{LINE}/accountTypeDescription"
BALANCE_FIELD = f"{LINE}/Tradeline/currentBalance"
HISTORY_FIELD = f"{LINE}/{HISTORY}/status"
CODE_FIELDS = tuple(
    f"{LINE}/{path}/{part}"
    for path in CODED_ELEMENTS
    for part in ("abbreviation", "description")
)


def lines(path: str = "") -> Column:
    """Return an array of a report's trade lines, or of their values at ``path`` if given."""
    return col(f"report/TradeLinePartition/{path}".rstrip("/").replace("/", "."))


def trade_line_field(path: str) -> Column:
    """Return the nested field at ``path`` in the ``line`` struct column."""
    return col(f"line/{path}".replace("/", "."))


def code_value(element: Column) -> Column:
    """Return a coded element's abbreviation, falling back to its description; null if both are empty or absent."""
    return coalesce(
        non_empty(element["abbreviation"]), non_empty(element["description"])
    )


def code_lists() -> Column:
    """Return one array of the report's trade line values per field in ``CODES``, in order."""
    return transform(
        array(*map(lines, CODES.values())),
        lambda elements: transform(elements, code_value),
    )


def account_types() -> Column:
    """Return the account type of each trade line, replacing nulls with an empty string."""
    return transform(
        lines("accountTypeDescription"),
        lambda description: coalesce(description, lit("")),
    )


def history_codes() -> Column:
    """Return the monthly codes from all of a report's payment history strings as one array."""
    return split_characters(array_join(lines(f"{HISTORY}/status"), ""))


def count_codes(uploads: DataFrame) -> DataFrame:
    """Count each report's trade lines by account type and by each of the coded elements."""
    counts = transform(array_append(code_lists(), account_types()), value_counts)
    counts_by_field = map_from_arrays(lit([*CODES, "account_type"]), counts)
    return (
        usable_reports(uploads, [TYPE_FIELD, *CODE_FIELDS])
        .select("upload_id", explode(counts_by_field).alias("field", "counts"))
        .select("upload_id", "field", explode("counts").alias("value", "trade_lines"))
    )


def count_payment_codes(uploads: DataFrame) -> DataFrame:
    """Count each report's payment codes in history strings and monthly entries."""
    monthly_entries = flatten(array_compact(lines(f"{HISTORY}/MonthlyPayStatus")))
    codes_by_source = {
        "from_string": history_codes(),
        "from_monthly": array_remove(monthly_entries["status"], ""),
    }
    return (
        usable_reports(
            uploads, [HISTORY_FIELD, f"{LINE}/{HISTORY}/MonthlyPayStatus*/status"]
        )
        .select(
            "upload_id",
            *(
                value_counts(codes).alias(name)
                for name, codes in codes_by_source.items()
            ),
        )
        .withColumn("code", explode(array_union(*map(map_keys, codes_by_source))))
        .select(
            "upload_id",
            "code",
            *(
                coalesce_zero(try_element_at(name, "code")).alias(name)
                for name in codes_by_source
            ),
        )
        .withColumn("total", col("from_string") + col("from_monthly"))
    )


def store_trade_lines(uploads: DataFrame, store: Store) -> DataFrame:
    """Overwrite the trade lines table with one row per trade line, and return the stored table."""
    fields = [
        TYPE_FIELD,
        f"{LINE}/Tradeline/creditorName",
        BALANCE_FIELD,
        *CODE_FIELDS,
        HISTORY_FIELD,
    ]
    trade_lines = (
        usable_reports(uploads, fields)
        .select("upload_id", "uploaded_at", posexplode(lines()).alias("index", "line"))
        .select(
            "upload_id",
            (col("index") + 1).alias("line_no"),
            month_start(col("uploaded_at")).alias("upload_month"),
            non_empty(trade_line_field("accountTypeDescription")).alias("account_type"),
            non_empty(trade_line_field("Tradeline/creditorName")).alias(
                "creditor_name"
            ),
            integer(trade_line_field("Tradeline/currentBalance")).alias(
                "current_balance"
            ),
            *(
                code_value(trade_line_field(path)).alias(name)
                for name, path in CODES.items()
            ),
            non_empty(trade_line_field(f"{HISTORY}/status")).alias("pay_history"),
        )
    )
    store.commit({TRADE_LINES: trade_lines})
    return store.latest(TRADE_LINES)
