"""Publishing DataFrames to the Spark catalog."""

from pyspark.sql import DataFrame

from tallyhouse.operators.columns import quoted
from tallyhouse.sources.store import Store

_OWNER_COMMENT = "Published by tallyhouse"


def materialize(df: DataFrame, store: Store, table: str) -> DataFrame:
    """Create or replace the catalog entry ``table`` (or ``schema.table``) with ``df`` and return the stored result.

    ``saveAsTable`` drops the old table before writing the new one. To avoid that gap, the data is committed to the
    store first and a view is then atomically pointed at it, even if the columns changed. Readers always see a
    complete table, even if the build is interrupted.
    """
    spark = df.sparkSession
    *namespace, table_name = table.split(".")
    identifier = ".".join(map(quoted, [*namespace, table_name]))
    exists = spark.catalog.tableExists(identifier)
    if exists and spark.catalog.getTable(identifier).description != _OWNER_COMMENT:
        raise ValueError(
            f"{table} is a table or view that this job does not own; drop it or choose another name"
        )

    store.commit({table_name: df})
    view_query = f"SELECT * FROM parquet.{quoted(store.folders(table_name)[-1])}"
    if exists:
        spark.sql(f"ALTER VIEW {identifier} AS {view_query}")
    else:
        if namespace:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(map(quoted, namespace))}")
        spark.sql(
            f"CREATE VIEW {identifier} COMMENT '{_OWNER_COMMENT}' AS {view_query}"
        )
    return spark.table(identifier)
