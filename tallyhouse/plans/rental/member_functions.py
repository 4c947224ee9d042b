"""SQL functions that look up a member's next in-stock title and remaining allowance."""

from datetime import date

from tallyhouse.plans.rental.allowance import compute_allowances
from tallyhouse.plans.rental.queues import get_next_in_stock
from tallyhouse.plans.rental.tables import RentalTables


def register_member_functions(tables: RentalTables, as_of: date) -> None:
    """Define ``next_in_stock(member_id)`` and ``remaining_allowance(member_id)`` for the session.

    Spark turns a call on a column into a join with the answers for all members, not into a query per row.
    """
    lookups = {
        "next_in_stock": (
            get_next_in_stock(tables.members, tables.rental_queue, tables.dvds),
            "dvd_id",
        ),
        "remaining_allowance": (
            compute_allowances(
                tables.members, tables.memberships, tables.rentals, as_of
            ),
            "allowance",
        ),
    }
    for name, (per_member, column) in lookups.items():
        per_member.createOrReplaceTempView(f"{name}_by_member")
        per_member.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(member BIGINT) "
            f"RETURN SELECT max({column}) FROM {name}_by_member WHERE member_id = member"
        )
