"""Schema-driven projections that handle new columns without code changes."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from tallyhouse.functions.dates import epoch_to_timestamp, timestamp_text
from tallyhouse.functions.text import snake_case_name


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def select_except(df: DataFrame, exclude: Collection[str]) -> DataFrame:
    """Drop the columns in ``exclude``, preserving column order and ignoring missing names."""
    return df.drop(*exclude)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename CamelCase columns to snake_case; ``Parent_Child`` becomes ``parent_child``."""
    return df.toDF(
        *("_".join(map(snake_case_name, name.split("_"))) for name in df.columns)
    )


def flatten_structs(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Flatten each struct column, except those in ``keep``, into one ``Parent_Child`` column per field."""
    columns: list[Column] = []
    for field in df.schema:
        column = col(quoted(field.name))
        if isinstance(field.dataType, StructType) and field.name not in keep:
            columns += [
                column[child].alias(f"{field.name}_{child}")
                for child in field.dataType.names
            ]
        else:
            columns.append(column)
    return df.select(*columns)


def standardize_timestamps(df: DataFrame) -> DataFrame:
    """Format every timestamp column as a ``yyyy-MM-dd HH:mm:ss`` string in UTC."""
    formatted = {}
    for field in df.schema:
        if isinstance(field.dataType, TimestampNTZType):
            formatted[field.name] = timestamp_text(col(quoted(field.name)))
        elif isinstance(field.dataType, TimestampType):
            formatted[field.name] = timestamp_text(
                epoch_to_timestamp(unix_micros(quoted(field.name)), "us")
            )
    return df.withColumns(formatted)
