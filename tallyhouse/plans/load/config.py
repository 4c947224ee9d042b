"""Read a load's source tables and field mappings from JSON config files."""

import json
import os
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.plans.load.incremental import Source
from tallyhouse.plans.load.staging import Field, Layout
from tallyhouse.sources.database import DatabaseTable


def read_layout(path: str) -> Layout:
    """Read ``{"key": "id", "fields": [{"name": ..., "type": ..., "path": ..., "width": ...}, ...]}``.

    The object may also set the ``time_format``, ``replacement`` and ``trim_blanks`` of a ``Layout``.
    """
    return _build_layout(**json.loads(Path(path).read_text(encoding="utf-8")))


def read_sources(spark: SparkSession, path: str) -> list[Source]:
    """Read a list of source tables, each with a ``name`` and either a ``parquet`` path or a ``database``.

    ``key``, ``widths`` and ``fields`` are optional. ``database`` holds the arguments of ``DatabaseTable``; its
    ``options_from_env`` maps JDBC options to environment variables, keeping passwords out of the config file.
    """
    return [
        _build_source(spark, **entry)
        for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def _build_source(
    spark: SparkSession,
    name: str,
    key: str = "id",
    parquet: str | None = None,
    database: dict | None = None,
    widths: dict[str, int] | None = None,
    fields: list[dict] | None = None,
) -> Source:
    if (parquet is None) == (database is None):
        raise ValueError(f"source {name} needs either parquet or database")
    table = (
        spark.read.parquet(parquet)
        if parquet
        else _build_database_table(**{"table": name, "key": key, **database})
    )
    return Source(
        name,
        table,
        key,
        widths or {},
        _build_layout(fields, key=key) if fields else None,
    )


def _build_database_table(
    options: dict | None = None, options_from_env: dict | None = None, **settings
) -> DatabaseTable:
    secrets = {
        option: os.environ[env_var]
        for option, env_var in (options_from_env or {}).items()
    }
    return DatabaseTable(options=(options or {}) | secrets, **settings)


def _build_layout(fields: list[dict], **settings) -> Layout:
    return Layout(tuple(Field(**field) for field in fields), **settings)
