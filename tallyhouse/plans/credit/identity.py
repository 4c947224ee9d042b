"""Borrower entity resolution and score tracking across credit reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    explode,
    get,
    lower,
    struct,
    transform,
    try_subtract,
    when,
)

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.credit.borrower import (
    BIRTH_FIELD,
    NAME_FIELDS,
    SCORE_FIELD,
    birth_date,
    names,
    risk_score,
)
from tallyhouse.plans.credit.reports import usable_reports


def identity(name: Column) -> Column:
    """Return a match key of birth date and lowercased first and last name, or null if any part is missing."""
    dob = birth_date()
    first = name["first"]
    last = name["last"]
    match_key = struct(
        dob.alias("born"), lower(first).alias("first"), lower(last).alias("last")
    )
    return when(dob.isNotNull() & (first != "") & (last != ""), match_key)


def score_changes(uploads: DataFrame) -> DataFrame:
    """Compare each scored report with the previous one that has the same current name and birth date.

    Reports are numbered across range partitions and self-joined on the row number, which scales to any
    number of reports per borrower.
    """
    scored = usable_reports(uploads, [*NAME_FIELDS, BIRTH_FIELD, SCORE_FIELD]).select(
        "upload_id",
        "uploaded_at",
        identity(get(names(), 0)).alias("borrower"),
        risk_score().alias("risk_score"),
    )
    numbered = number_rows(
        checkpoint(scored.dropna()),
        ["borrower"],
        ["uploaded_at", "upload_id"],
        "report_no",
    )
    previous = numbered.select(
        "borrower",
        (col("report_no") + 1).alias("report_no"),
        struct("upload_id", "uploaded_at", "risk_score").alias("previous"),
    )
    return numbered.join(previous, ["borrower", "report_no"], "left").select(
        "upload_id",
        col("report_no").cast("int"),
        "risk_score",
        col("previous.upload_id").alias("previous_upload_id"),
        try_subtract("risk_score", "previous.risk_score").alias("score_change"),
        datediff(
            col("uploaded_at").cast("date"), col("previous.uploaded_at").cast("date")
        ).alias("days_since"),
    )


def link_borrowers(uploads: DataFrame) -> DataFrame:
    """Group reports that are transitively connected by shared identities, including former names.

    Each report is linked only to the minimum upload id for each of its identities, avoiding all-pairs edges.
    Sorting the edges by birth date and first name co-locates each borrower's edges.
    """
    identities = array_compact(transform(names(), identity)).alias("identities")
    reports = checkpoint(
        usable_reports(uploads, [*NAME_FIELDS, BIRTH_FIELD]).select(
            "upload_id", identities
        )
    )
    report_identities = reports.select(
        "upload_id", explode("identities").alias("identity")
    )
    first_uploads = report_identities.groupBy("identity").agg(
        F.min("upload_id").alias("founder")
    )
    edges = lookup_join(report_identities, first_uploads, ["identity"]).filter(
        "upload_id != founder"
    )
    components = connected_components(
        edges.orderBy("identity", "upload_id").select("upload_id", "founder")
    )
    assignments = reports.join(
        components.toDF("upload_id", "component"), "upload_id", "left"
    ).select("upload_id", coalesce("component", "upload_id").alias("borrower_id"))
    report_counts = components.groupBy(col("component").alias("borrower_id")).agg(
        (count("*") + 1).alias("reports")
    )
    return lookup_join(assignments, report_counts, ["borrower_id"], "left").fillna(
        1, ["reports"]
    )
