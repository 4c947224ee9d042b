"""Bulk loading of JSON lines into typed columns using a JSON path mapping."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    ltrim,
    rtrim,
    schema_of_variant,
    struct,
    try_parse_json,
    try_to_binary,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import TIME_FORMAT, strict_timestamp
from tallyhouse.functions.text import truncate_text, repair_utf8
from tallyhouse.operators.columns import quoted
from tallyhouse.operators.lineage import checkpoint, with_column_once
from tallyhouse.sources.long_json import LONG_OBJECT, read_long_object
from tallyhouse.sources.store import Store

STAGING, REJECTED = "staging", "rejected_lines"

TIME_TYPES = ("timestamp_ntz", "timestamp")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

NULL_BY_NAME = "_null_by_name"
REJECTION = "_rejection"
REJECTED_LINE = "_rejected_line"
_SEALED = "_sealed"
_LONG = "_long"
_TEXTS = "_texts"


@dataclass(frozen=True)
class Field:
    """A staging column definition: Spark type, JSON path (defaults to the column name) and optional maximum width.

    A value that cannot be cast to the type causes the line to be rejected. If the field is ``lenient``, the value
    becomes null instead, and integer types accept only JSON integers.
    """

    name: str
    type: str = "string"
    path: str | None = None
    width: int | None = None
    lenient: bool = False

    @property
    def json_path(self) -> str:
        return self.path or f'$["{self.name}"]'


@dataclass(frozen=True)
class Layout:
    """The schema of a staging table and the options for parsing exported lines into it.

    ``key`` names the column that must be a JSON integer. Each invalid UTF-8 byte is replaced with ``replacement``.
    Strings are truncated only if their field has a width, and are then right-trimmed; ``trim_blanks`` right-trims all
    strings. ``second_reading`` enables the Python fallback parser. Without it, lines that exceed the limits of Spark's
    parser are rejected as ``bad_json``.
    """

    fields: tuple[Field, ...]
    key: str = "id"
    time_format: str = TIME_FORMAT
    replacement: str = "^"
    trim_blanks: bool = True
    second_reading: bool = True

    @classmethod
    def like(cls, schema: StructType, key: str, widths: Mapping[str, int]) -> "Layout":
        """Map each column of a source table to the JSON field of the same name."""
        return cls(
            tuple(
                Field(c.name, c.dataType.simpleString(), width=widths.get(c.name))
                for c in schema
            ),
            key,
        )

    def narrowed_to(self, *string_cols: str) -> "Layout":
        """Drop all string columns except those named. Strings never cause a rejection, so the same lines load."""
        return replace(
            self,
            fields=tuple(
                f for f in self.fields if f.type != "string" or f.name in string_cols
            ),
        )

    def uncut(self) -> "Layout":
        """Return a copy with string truncation and trimming disabled."""
        return replace(
            self,
            fields=tuple(replace(f, width=None) for f in self.fields),
            trim_blanks=False,
        )

    def extended_by(self, *fields: Field) -> "Layout":
        """Return a copy with ``fields`` appended."""
        return replace(self, fields=(*self.fields, *fields))


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the binary ``raw_line`` column and add the layout's typed columns.

    ``NULL_BY_NAME`` maps each top-level JSON key to whether its value is null. ``REJECTION`` is null for a
    loadable line, and otherwise the first of ``bad_json``, ``bad_id``, ``bad_timestamp`` and ``bad_value`` that
    applies. With the fallback parser enabled, length and nesting depth never make a line ``bad_json``.

    JSON allows duplicate keys, and the last value is used. Spark's parser rejects them by default, so such lines also
    use the slower fallback parser, unless the session sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    if conflicting_cols := [
        field.name for field in layout.fields if field.name in lines.columns
    ]:
        raise ValueError(
            f"the lines already have the columns {conflicting_cols}; map those fields to other names"
        )
    raw_values = struct(
        *(
            _get_field_value(layout, field, "string").alias(field.name)
            for field in layout.fields
        )
    )
    typed_values = struct(
        *(_value(layout, field).alias(field.name) for field in layout.fields)
    )
    typed_df = with_column_once(
        _with_parsed_json(lines, layout), _TEXTS, raw_values
    ).select("*", inline(array(typed_values)))

    def any_cast_failed(fields: list[Field]) -> Column:
        names = (quoted(field.name) for field in fields if not field.lenient)
        return expr(
            " OR ".join(
                f"{name} IS NULL AND {_TEXTS}.{name} IS NOT NULL" for name in names
            )
            or "false"
        )

    key_field = next(field for field in layout.fields if field.name == layout.key)
    is_single_object = try_variant_get(_SEALED, "$[1]", "bigint").eqNullSafe(
        _sentinel()
    ) | isnotnull(_LONG)
    rejection_reason = (
        when(~is_single_object, "bad_json")
        .when(
            ~_is_integer(layout, key_field) | isnull(quoted(key_field.name)), "bad_id"
        )
        .when(
            any_cast_failed(
                [field for field in layout.fields if field.type in TIME_TYPES]
            ),
            "bad_timestamp",
        )
        .when(
            any_cast_failed(
                [field for field in layout.fields if field.type != "string"]
            ),
            "bad_value",
        )
    )
    field_map_expr = f"try_variant_get({_SEALED}, '$[0]', 'map<string, variant>')"
    null_flags = expr(
        f"coalesce({_LONG}.is_null, transform_values({field_map_expr}, (name, value) -> is_variant_null(value)))"
    )
    return typed_df.withColumns(
        {NULL_BY_NAME: null_flags, REJECTION: rejection_reason}
    ).drop(_SEALED, _LONG, _TEXTS)


def build_staging_rows(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into staging rows, retaining the raw bytes only for rejected lines."""
    rejected_line = when(col(REJECTION).isNotNull(), col("raw_line"))
    return (
        parse_lines(lines, layout)
        .withColumn(REJECTED_LINE, rejected_line)
        .drop(NULL_BY_NAME, "raw_line")
    )


def filter_loadable(staged_df: DataFrame) -> DataFrame:
    """Return the loadable rows from the output of ``build_staging_rows``."""
    return staged_df.filter(col(REJECTION).isNull()).drop(REJECTION, REJECTED_LINE)


def rejected(staged_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the rejected rows from the output of ``build_staging_rows``, with their ``reason`` and ``raw_line``."""
    return (
        staged_df.filter(col(REJECTION).isNotNull())
        .drop(*(field.name for field in layout.fields))
        .withColumnsRenamed({REJECTION: "reason", REJECTED_LINE: "raw_line"})
    )


def copy_to_staging(lines: DataFrame, layout: Layout, store: Store) -> DataFrame:
    """Store the loadable lines as a typed table, quarantine the others, and return the table."""
    staged_df = checkpoint(build_staging_rows(lines, layout))
    store.commit(
        {STAGING: filter_loadable(staged_df), REJECTED: rejected(staged_df, layout)}
    )
    return store.latest(STAGING)


def record_rejected_lines(lines: DataFrame, layout: Layout, store: Store) -> DataFrame:
    """Dry-run a load, storing and returning only the lines that fail validation."""
    validation_layout = layout.narrowed_to()
    store.commit(
        {
            REJECTED: rejected(
                build_staging_rows(lines, validation_layout), validation_layout
            )
        }
    )
    return store.latest(REJECTED)


def _with_parsed_json(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each line that starts with ``{`` by wrapping it in the JSON array ``[line, sentinel]``.

    Spark's parser ignores anything after the first value. The sentinel is the line's own hash, which trailing
    text cannot forge, so it is the second element only if the line is exactly one object. Only lines that Spark
    fails to parse are sent to the Python fallback parser.
    """
    text = col("_text")
    wrapped_json = concat(
        lit("["), text, lit(","), _sentinel().cast("string"), lit("]")
    )
    starts_with_brace = ltrim(text, lit(" \t\r\n")).startswith("{")
    repaired_text = repair_utf8(col("raw_line"), json.dumps(layout.replacement)[1:-1])
    parsed_df = with_column_once(
        lines.withColumn("_text", repaired_text),
        _SEALED,
        when(starts_with_brace, try_parse_json(wrapped_json)),
    )
    fallback_result = read_long_object(
        when(isnull(_SEALED), repaired_text), [f.json_path for f in layout.fields]
    )
    null_result = lit(None).cast(LONG_OBJECT)
    return parsed_df.drop("_text").withColumn(
        _LONG, fallback_result if layout.second_reading else null_result
    )


def _sentinel() -> Column:
    return xxhash64("raw_line")


def _get_field_value(layout: Layout, field: Field, as_type: str) -> Column:
    """Extract a field's value from the output of Spark's parser or the Python fallback parser."""
    fallback_field = f"{_LONG}.found[{layout.fields.index(field)}]"
    variant_expr = f"if({fallback_field}.is_string, {fallback_field}.text::variant, try_parse_json({fallback_field}.text))"
    fallback_value = (
        expr(f"{fallback_field}.text")
        if as_type == "string"
        else try_variant_get(expr(variant_expr), "$", as_type)
    )
    return coalesce(
        try_variant_get(_SEALED, f"$[0]{field.json_path.removeprefix('$')}", as_type),
        fallback_value,
    )


def _is_integer(layout: Layout, field: Field) -> Column:
    return schema_of_variant(_get_field_value(layout, field, "variant")).eqNullSafe(
        "BIGINT"
    )


def _value(layout: Layout, field: Field) -> Column:
    text = col(f"{_TEXTS}.{quoted(field.name)}")
    if field.type == "string" and field.width is not None:
        return truncate_text(text, field.width)
    if field.type == "string":
        return rtrim(text) if layout.trim_blanks else text
    if field.type == "timestamp_ntz":
        return strict_timestamp(text, layout.time_format)
    if field.type == "timestamp":
        return concat(
            strict_timestamp(text, layout.time_format).cast("string"), lit("Z")
        ).cast("timestamp")
    if field.type == "binary":
        return try_to_binary(text, lit("base64"))
    if field.lenient and field.type in INTEGER_TYPES:
        return when(
            _is_integer(layout, field), _get_field_value(layout, field, field.type)
        )
    return _get_field_value(layout, field, field.type)
