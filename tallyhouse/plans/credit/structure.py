"""Schema-agnostic views of the XML files, so new fields appear without code changes."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.arrays import first_match, bind_once
from tallyhouse.functions.numbers import unsigned_integer
from tallyhouse.functions.text import snake_case
from tallyhouse.operators.parallel import repartition_if_needed
from tallyhouse.plans.credit.reports import (
    MARKER,
    REPEATING,
    REPORT,
    SNAPSHOT,
    strip_payloads,
)
from tallyhouse.plans.credit.snapshot import ZERO_UTILIZATION
from tallyhouse.plans.credit.trade_lines import HISTORY
from tallyhouse.sources.xml_text import wrap_in_root
from tallyhouse.sources.xml_tree import extract_leaf_values, parse_outline, xml_to_json

# Child elements that are not expanded when a report is flattened.
UNFLATTENED_ELEMENTS = (MARKER, "TradeLinePartition", "Message")

HISTORY_CLASSES = ("absent", "missing", "structured")


def convert_files_to_json(uploads: DataFrame) -> DataFrame:
    """Convert every well-formed file to nested JSON, preserving all fields."""
    report_json = xml_to_json(wrap_in_root(strip_payloads()), REPEATING).alias(
        "report_json"
    )
    return (
        repartition_if_needed(uploads, "upload_id")
        .select("upload_id", report_json)
        .dropna()
    )


def profile_leaf_paths(uploads: DataFrame) -> DataFrame:
    """Profile every leaf path in the well-formed files: counts, maximum value length and first-seen timestamp."""
    return (
        repartition_if_needed(uploads, "upload_id")
        .select(
            "uploaded_at",
            extract_leaf_values(wrap_in_root(strip_payloads())).alias("leaves"),
        )
        .select("uploaded_at", inline("leaves"))
        .select("uploaded_at", "path", posexplode("values").alias("index", "value"))
        .groupBy("path")
        .agg(
            count("*").alias("occurrences"),
            count_if(col("index") == 0).alias("files"),
            count_if(col("value") == "").alias("empty_values"),
            F.max(length("value")).alias("max_length"),
            F.min("uploaded_at").alias("first_seen"),
        )
    )


def flatten_reports(uploads: DataFrame) -> DataFrame:
    """Flatten each report by one level, returning one row per ``Parent_Child`` key."""
    child = col("child")
    skip_flattening = (
        child["name"].isin(*UNFLATTENED_ELEMENTS) | child["text"].isNotNull()
    )

    def build_entry(key: Column, field: Column) -> Column:
        return struct(
            key.alias("flat_key"),
            _is_repeating(field).alias("is_list"),
            field["text"].alias("text"),
        )

    entries = when(skip_flattening, array(build_entry(child["name"], child))).otherwise(
        transform(
            child["fields"],
            lambda field: build_entry(
                concat_ws("_", child["name"], field["name"]), field
            ),
        )
    )
    first_entry = F.min(struct("outer", "inner", "entry.is_list", "entry.text"))
    is_list = col("first.is_list")
    text = col("first.text")
    return (
        _parse_outlines(uploads, [{REPORT}, None, None])
        .select(
            "upload_id",
            posexplode(_deduplicate_fields(col("children"))).alias("outer", "child"),
        )
        .select("upload_id", "outer", posexplode(entries).alias("inner", "entry"))
        .groupBy("upload_id", "entry.flat_key")
        .agg(count("*").alias("found"), first_entry.alias("first"))
        .select(
            "upload_id",
            "flat_key",
            when(is_list, "list")
            .when(text.isNull(), "object")
            .otherwise("text")
            .alias("kind"),
            when(is_list, col("found")).otherwise(1).cast("int").alias("entries"),
            when(~is_list, text).alias("text_value"),
        )
    )


def group_fields_by_prefix(
    uploads: DataFrame, sections: Sequence[str] = ("Borrower", "Sources")
) -> DataFrame:
    """Return one sorted list of fields for each of a report's ``sections``, and one for its snapshot."""
    elements = {name: _find_child(col("children"), name) for name in sections} | {
        SNAPSHOT: _find_child(col("top"), SNAPSHOT)
    }
    fields_by_prefix = map_from_arrays(
        lit(list(elements)), array(*map(_sorted_name_value_pairs, elements.values()))
    )
    outlines = _parse_outlines(uploads, [{REPORT, SNAPSHOT}, None, None])
    return outlines.select(
        "upload_id", explode(fields_by_prefix).alias("prefix", "fields")
    )


def extract_snapshot_values(uploads: DataFrame) -> DataFrame:
    """Return every scalar snapshot field with its snake_case name, parsing digit-only values as integers."""
    int_value = unsigned_integer(col("value"))
    is_zero_utilization = (col("name") == "Utilization") & int_value.eqNullSafe(0)
    return (
        _parse_outlines(uploads, [{REPORT, SNAPSHOT}, None])
        .select(
            "upload_id",
            inline(_sorted_name_value_pairs(_find_child(col("top"), SNAPSHOT))),
        )
        .filter(col("value").isNotNull())
        .select(
            "upload_id",
            col("name").alias("field"),
            snake_case(col("name")).alias("snake_name"),
            when(~is_zero_utilization, int_value).alias("int_value"),
            when(is_zero_utilization, ZERO_UTILIZATION)
            .when(int_value.isNull(), col("value"))
            .alias("text_value"),
        )
    )


def classify_histories(uploads: DataFrame) -> DataFrame:
    """Count each report's trade lines by payment history: absent, missing (no fields) or structured (any fields)."""
    path_segments = HISTORY.split("/")

    def classify_history(element: Column) -> Column:
        for segment in path_segments:
            element = _find_child(element["fields"], segment)
        return (
            when(element.isNull(), "absent")
            .when(element["text"].isNull(), "structured")
            .otherwise("missing")
        )

    trade_lines = F.filter(
        "children", lambda child: child["name"] == "TradeLinePartition"
    )
    total = array_size("classes").cast("bigint")
    counts = (
        (total - array_size(array_remove("classes", name))).alias(name)
        for name in HISTORY_CLASSES
    )
    return (
        _parse_outlines(
            uploads,
            [
                {REPORT},
                {MARKER, "TradeLinePartition"},
                *({segment} for segment in path_segments),
            ],
        )
        .withColumn("classes", transform(trade_lines, classify_history))
        .select("upload_id", total.alias("trade_lines"), *counts)
    )


def _parse_outlines(
    uploads: DataFrame, levels: Sequence[Collection[str] | None]
) -> DataFrame:
    """Parse each valid file into top-level elements (``top``) and report ``children``, starting at the marker."""
    fields = col("fields")
    marker_pos = array_position(
        transform(fields, lambda f: (f["name"] == MARKER) & ~f["is_attribute"]), True
    )
    children = when(
        marker_pos > 0, F.slice(fields, marker_pos.cast("int"), array_size(fields))
    )
    return (
        repartition_if_needed(uploads, "upload_id")
        .select(
            "upload_id",
            parse_outline(wrap_in_root(strip_payloads()), levels).alias("top"),
        )
        .withColumn("fields", _find_child(col("top"), REPORT)["fields"])
        .select("upload_id", "top", children.alias("children"))
        .filter(col("children").isNotNull())
    )


def _find_child(fields: Column, name: str) -> Column:
    return first_match(fields, lambda field: field["name"] == name)


def _is_repeating(field: Column) -> Column:
    return field["name"].isin(*sorted(REPEATING))


def _deduplicate_fields(fields: Column, keep_lists: bool = True) -> Column:
    """Deduplicate fields by name, keeping the first. ``REPEATING`` elements are exempt if ``keep_lists`` is set."""

    def deduplicate(names: Column) -> Column:
        return F.filter(
            fields,
            lambda f, i: (_is_repeating(f) & keep_lists)
            | (array_position(names, f["name"]) == i + 1),
        )

    return bind_once(fields["name"], deduplicate)


def _sorted_name_value_pairs(element: Column) -> Column:
    unique_fields = _deduplicate_fields(
        coalesce(element["fields"], array()), keep_lists=False
    )
    return sort_array(
        transform(
            unique_fields,
            lambda f: struct(f["name"].alias("name"), f["text"].alias("value")),
        )
    )
