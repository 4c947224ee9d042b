"""Table definitions for the rental service."""

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.tables import read_tables

MEMBER_DVD_KEY = ("member_id", "dvd_id")

# Tables overwritten on commit.
RENTALS = "rentals"
DVDS = "dvds"
QUEUE = "rental_queue"

# Tables appended to on commit.
ACCEPTED = "accepted_actions"
REFUSED = "refused_actions"
LOSS_HISTORY = "loss_history"
NEW_RENTALS = "new_rentals"


@dataclass(frozen=True)
class RentalTables:
    """A point-in-time snapshot of the rental service tables."""

    rentals: DataFrame
    dvds: DataFrame
    rental_queue: DataFrame
    members: DataFrame
    memberships: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RentalTables":
        """Read all five Parquet tables from ``folder``."""
        return cls(*read_tables(spark, folder, *(field.name for field in fields(cls))))

    def of_members(self, actions: DataFrame) -> "RentalTables":
        """Filter the member-keyed tables to the members in ``actions`` to reduce shuffle volume for small batches."""
        member_ids = actions.select("member_id").distinct()
        tables = {
            RENTALS: self.rentals,
            QUEUE: self.rental_queue,
            "members": self.members,
        }
        return replace(
            self,
            **{
                name: lookup_join(df, member_ids, ["member_id"], "left_semi")
                for name, df in tables.items()
            }
        )
