"""Sequential reference implementation of the rental procedure, used to validate the Spark jobs."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse.plans.rental.tables import (
    DVDS,
    LOSS_HISTORY,
    NEW_RENTALS,
    QUEUE,
    REFUSED,
    RENTALS,
    RentalTables,
)
from tests.support import assert_rows, table

RUN_TIME = datetime(2024, 12, 31, 23)
MONTH_BOUNDS = (datetime(2024, 11, 30), datetime(2024, 12, 31))

SCHEMAS = {
    "rentals": "rental_id bigint, member_id bigint, dvd_id bigint, rental_request_date timestamp_ntz, "
    "rental_shipped_date timestamp_ntz, rental_returned_date timestamp_ntz",
    "dvds": "dvd_id bigint, dvd_title string, dvd_quantity_on_hand int, dvd_quantity_on_rent int, "
    "dvd_lost_quantity int",
    "rental_queue": "member_id bigint, dvd_id bigint, queue_position int",
    "members": "member_id bigint, membership_id bigint",
    "memberships": "membership_id bigint, membership_limit_per_month int, dvd_at_time int, lost_dvd_price decimal(8,2)",
    "rental_actions": "action_id bigint, member_id bigint, dvd_id bigint, action_code int, received_at timestamp_ntz",
}


def make_random_tables(spark, seed, members=40, titles=12, actions=260):
    """Generate small rental tables with stock contention and edge cases, heavily skewed to member 1 and title 1."""
    rng = random.Random(seed)

    def sample_member_id():
        return rng.choice([1, rng.randint(1, members + 2), rng.randint(1, members + 2)])

    def sample_dvd_id():
        return rng.choice([1, rng.randint(1, titles + 1), rng.randint(1, titles + 1)])

    timestamps = [
        None,
        *MONTH_BOUNDS,
        MONTH_BOUNDS[0] + timedelta(microseconds=1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 12, 9),
    ]
    plans = [
        (1, 4, 2, Decimal("9.99")),
        (2, 9, 5, None),
        (3, 99, 8, Decimal(5)),
        (4, None, 3, None),
        (5, 3, 3, None),
    ]
    rentals = [
        (
            n,
            rng.randint(1, members + 1),
            rng.choice([None] + [sample_dvd_id()] * 9),
            timestamps[-1],
            rng.choice(timestamps),
            returned_at,
        )
        for n, returned_at in enumerate(
            rng.choices(timestamps + [None] * 9, k=members * 4)
        )
    ]
    queue = [
        (sample_member_id(), sample_dvd_id(), rng.choice([None, 1, 2, 2, 3, 50]))
        for _ in range(members * 7)
    ]
    member_dvd_pairs = (
        [row[1:3] for row in rentals] * 2
        + [row[:2] for row in queue]
        + [(None, 1), (1, None)] * 3
    )
    noon = datetime(2024, 12, 31, 12)
    action_rows = [
        (
            n,
            *rng.choice(member_dvd_pairs),
            rng.choice([0, 0, 0, 0, 1, 7, None]),
            noon + timedelta(minutes=rng.randint(0, 60)),
        )
        for n in range(actions)
    ]
    rows_by_table = {
        "rentals": rentals,
        "dvds": [
            (
                n,
                rng.choice([None, "Twin", f"Title {n}"]),
                stock,
                rng.choice([None, 0, 9]),
                rng.choice([None, 0]),
            )
            for n, stock in enumerate(
                rng.choices([None, -2, -1, 0, 0, 1, 1, 2, 3, 5], k=titles), 1
            )
        ],
        "rental_queue": queue + queue[:9],
        "members": [
            (n, 3 if n == 1 else rng.choice([None, 9, 1, 2, 2, 3, 3, 3, 4, 5]))
            for n in range(members + 1)
        ],
        "memberships": plans,
        "rental_actions": action_rows + action_rows[:20],
    }
    return {
        name: table(spark, SCHEMAS[name], rows) for name, rows in rows_by_table.items()
    }


def make_initial_tables(tables):
    return RentalTables(
        **{name: df for name, df in tables.items() if name != "rental_actions"}
    )


def assert_same_state(store, reference, current=None):
    """Assert that the appended records and the stored (or ``current``) tables match the reference service."""
    dvds, queue, rentals = map(
        vars(current).get if current else store.latest, (DVDS, QUEUE, RENTALS)
    )
    new_rentals = store.appended(NEW_RENTALS)
    assert_rows(
        new_rentals.select("action_id", "member_id", "pick_no", "dvd_id"),
        reference.picks,
    )
    assert_rows(store.appended(REFUSED).select("action_id"), reference.refused)
    assert_rows(store.appended(LOSS_HISTORY), reference.losses)
    assert_rows(dvds, [tuple(dvd.values()) for dvd in reference.dvds.values()])
    assert_rows(
        queue,
        [
            (member_id, *entry)
            for member_id, entries in reference.queues.items()
            for entry in entries
        ],
    )

    rentals, expected = rentals.collect(), [
        row for rows in reference.rentals.values() for row in rows
    ]
    assert_rows(
        [row[1:] for row in rentals], [tuple(row.values())[1:] for row in expected]
    )
    existing_ids = [
        row["rental_id"] for row in expected if row["rental_id"] is not None
    ]
    new_ids = range(max(existing_ids) + 1, max(existing_ids) + 1 + len(reference.picks))
    assert sorted(row.rental_id for row in rentals) == [*sorted(existing_ids), *new_ids]
    assert_rows(
        new_rentals.select("rental_id", "dvd_id"),
        zip(new_ids, (pick[3] for pick in reference.picks)),
    )


class ReferenceRentalService:
    """In-memory rental service that stores the tables as Python objects and updates them in place."""

    def __init__(self, tables):
        rows_by_table = {
            name: [row.asDict() for row in df.collect()] for name, df in tables.items()
        }
        plans = {plan["membership_id"]: plan for plan in rows_by_table["memberships"]}
        self.plans = {
            member["member_id"]: plans.get(member["membership_id"], {})
            for member in rows_by_table["members"]
        }
        self.dvds = {dvd["dvd_id"]: dvd for dvd in rows_by_table["dvds"]}
        self.rentals = defaultdict(list)
        self.queues = defaultdict(list)
        for rental in rows_by_table["rentals"]:
            self.rentals[rental["member_id"]].append(rental)
        for member_id, dvd_id, position in map(
            dict.values, rows_by_table["rental_queue"]
        ):
            self.queues[member_id].append((dvd_id, position))
        self.actions = sorted(
            {tuple(action.values()) for action in rows_by_table["rental_actions"]},
            key=lambda a: (a[4], a[0]),
        )
        self.refused, self.losses, self.picks = [], [], []

    def unreturned(self, member_id):
        return [
            rental["dvd_id"]
            for rental in self.rentals[member_id]
            if rental["rental_returned_date"] is None
        ]

    def allowance(self, member_id):
        plan = self.plans.get(member_id, {})
        monthly_limit = plan.get("membership_limit_per_month")
        concurrent_limit = plan.get("dvd_at_time")
        if not self.rentals[member_id]:
            return concurrent_limit or 0
        if None in (monthly_limit, concurrent_limit) or not self.unreturned(member_id):
            return 0
        ship_dates = [
            rental["rental_shipped_date"]
            for rental in self.rentals[member_id]
            if rental["dvd_id"] is not None
        ]
        remaining_quotas = {
            monthly_limit
            - sum(
                MONTH_BOUNDS[0] < ship_date < MONTH_BOUNDS[1]
                for ship_date in ship_dates
                if ship_date
            ),
            concurrent_limit
            - sum(dvd_id is not None for dvd_id in self.unreturned(member_id)),
        }
        return min(remaining_quotas) if len(remaining_quotas) == 2 else 0

    def count(self, dvd_id, column, delta):
        if self.dvds.get(dvd_id, {}).get(column) is not None:
            self.dvds[dvd_id][column] += delta

    def post(self, action):
        """Apply one action and return whether it was accepted."""
        action_id, member_id, dvd_id, action_code, _ = action
        if dvd_id is None or dvd_id not in self.unreturned(member_id):
            self.refused.append((action_id,))
            return False
        if action_code == 0:
            self.count(dvd_id, "dvd_quantity_on_hand", 1)
            for rental in self.rentals[member_id]:
                if rental["dvd_id"] == dvd_id:
                    rental["rental_returned_date"] = RUN_TIME
        if action_code == 1:
            self.count(dvd_id, "dvd_lost_quantity", 1)
            price = self.plans.get(member_id, {}).get("lost_dvd_price")
            self.losses.append(
                (action_id, len(self.losses) + 1, member_id, dvd_id, price)
            )
        return True

    def refill(self, member_id, action_id=None):
        for pick_no in range(1, self.allowance(member_id) + 1):
            queue = sorted(
                self.queues[member_id],
                key=lambda entry: (entry[1] is not None, entry[1] or 0, entry[0]),
            )
            in_stock = [
                dvd_id
                for dvd_id, _ in queue
                if (self.dvds.get(dvd_id, {}).get("dvd_quantity_on_hand") or 0) > 0
            ]
            if not in_stock:
                return
            dvd_id = in_stock[0]
            self.queues[member_id] = [entry for entry in queue if entry[0] != dvd_id]
            self.count(dvd_id, "dvd_quantity_on_hand", -1)
            self.count(dvd_id, "dvd_quantity_on_rent", 1)
            dates = {
                "rental_request_date": RUN_TIME,
                "rental_shipped_date": None,
                "rental_returned_date": None,
            }
            self.rentals[member_id].append(
                {"rental_id": None, "member_id": member_id, "dvd_id": dvd_id, **dates}
            )
            self.picks.append((action_id, member_id, pick_no, dvd_id))

    def serve_everyone(self):
        for member_id in sorted(self.plans):
            self.refill(member_id)

    def process(self, actions):
        first_accepted = {}
        for action in actions:
            if self.post(action):
                first_accepted.setdefault(action[1], action[0])
        for member_id, action_id in first_accepted.items():
            self.refill(member_id, action_id)

    def replay(self, actions):
        for action in actions:
            self.process([action])
