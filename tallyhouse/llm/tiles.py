"""Cogroup probes with index entries by cell, salting skewed cells to bound task size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint_as_table


def search_cells(
    entries: DataFrame,
    probes: DataFrame,
    search: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str,
    entries_per_tile: int,
    probes_per_tile: int,
) -> DataFrame:
    """Apply ``search(cell, entries, probes)``, covering each probe-entry pair within a cell exactly once.

    Both inputs need an integer ``cell`` and a ``salt`` that distinguishes their rows. A cell with too many entries or
    probes is partitioned by salt into a grid of tiles of roughly the given size, which are searched independently.
    """
    tagged_cells = entries.select("cell", lit(True).alias("is_entry")).union(
        probes.select("cell", lit(False))
    )
    grid_sizes, skewed_cell_count = checkpoint_as_table(
        tagged_cells.groupBy("cell")
        .agg(
            ceil(count_if("is_entry") / entries_per_tile).alias("entry_parts"),
            ceil(count_if(~col("is_entry")) / probes_per_tile).alias("probe_parts"),
        )
        .where(col("entry_parts") * col("probe_parts") > 1)
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        if not skewed_cell_count:
            return df.drop("salt").groupBy("cell")
        num_parts, num_replicas = (
            coalesce(f"{name}_parts", lit(1)) for name in (side, other_side)
        )
        return (
            lookup_join(df, grid_sizes, ["cell"], "left")
            .withColumn(f"{side}_part", pmod(xxhash64("salt"), num_parts))
            .withColumn(
                f"{other_side}_part", explode(sequence(lit(0), num_replicas - 1))
            )
            .drop("salt", "entry_parts", "probe_parts")
            .groupBy("cell", "entry_part", "probe_part")
        )

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_tile(
        tile_key: tuple[pa.Scalar, ...], tile_entries: pa.Table, tile_probes: pa.Table
    ) -> pa.Table:
        if not (tile_entries.num_rows and tile_probes.num_rows):
            return arrow_schema.empty_table()
        return search(tile_key[0].as_py(), tile_entries, tile_probes)

    tiles = group_by_tile(entries, "entry", "probe").cogroup(
        group_by_tile(probes, "probe", "entry")
    )
    return tiles.applyInArrow(search_tile, schema)
