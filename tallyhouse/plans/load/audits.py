"""Archive audits: source reconciliation and schema drift detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from tallyhouse.functions.dates import whole_seconds
from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.lineage import checkpoint, checkpoint_with_metric
from tallyhouse.plans.load.staging import (
    NULL_BY_NAME,
    REJECTION,
    Layout,
    filter_loadable,
    parse_lines,
    build_staging_rows,
)


def reconcile_with_source(
    source: DataFrame, lines: DataFrame, layout: Layout
) -> DataFrame:
    """List the keys that are ``pending``, ``missing``, ``deleted`` or ``stale`` in the archive."""
    key = layout.key
    archived_keys, watermark = checkpoint_with_metric(
        filter_loadable(build_staging_rows(lines, layout.narrowed_to()))
        .groupBy(key)
        .agg(
            count("*").alias("copies"), F.max("updated_at").alias("landed_updated_at")
        ),
        coalesce_zero(F.max(key)),
    )
    source_keys = source.select(
        key,
        lit(True).alias("live"),
        whole_seconds(col("updated_at")).alias("source_updated_at"),
    )
    finding = (
        when(
            col("copies").isNull(),
            when(col(key) > watermark, "pending").otherwise("missing"),
        )
        .when(col("live").isNull(), "deleted")
        .when(~col("source_updated_at").eqNullSafe(col("landed_updated_at")), "stale")
    )
    return (
        source_keys.join(archived_keys, key, "full")
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .select(
            key,
            "finding",
            coalesce_zero("copies").alias("copies"),
            "source_updated_at",
            "landed_updated_at",
        )
    )


def detect_schema_drift(lines: DataFrame, layout: Layout) -> DataFrame:
    """Report first and last seen dates and drift status for each top-level field of the loadable lines."""
    field_stats = checkpoint(
        parse_lines(lines, layout.narrowed_to())
        .filter(col(REJECTION).isNull())
        .select("event_date", explode(NULL_BY_NAME).alias("field", "is_null"))
        .groupBy("field")
        .agg(
            count("*").alias("line_count"),
            count_if("is_null").alias("null_count"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    drift = (
        when(col("last_date") < field_stats.agg(F.max("last_date")).scalar(), "dropped")
        .when(
            col("first_date") > field_stats.agg(F.min("first_date")).scalar(), "added"
        )
        .otherwise("stable")
    )
    return field_stats.withColumn("drift", drift)
