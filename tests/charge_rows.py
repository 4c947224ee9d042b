"""A small charges dataset with nulls, duplicates, ties and skew toward one customer."""

import random
from datetime import datetime, timedelta
from decimal import Decimal


def make_edge_case_charges(count=600):
    """Return charges around local midnight on the days before and after daylight saving time starts."""
    rng = random.Random(0)
    rows = []
    for _ in range(count):
        day = datetime(2024, 2, 1) + timedelta(
            days=rng.choice([*range(0, 60, 2), 37, 38, 39, 99])
        )
        charge_time = day + timedelta(
            hours=rng.choice([2, 7, 8]), microseconds=rng.choice([-1, 0])
        )
        rows.append(
            (
                rng.choice([None, 1, rng.randint(2, count), rng.randint(2, count)]),
                rng.choice([None] + [charge_time] * 9),
                rng.choice(
                    [
                        None,
                        *map(
                            Decimal,
                            [
                                "0",
                                "0.50",
                                "-0.50",
                                "-7.25",
                                "2.50",
                                "1.01",
                                "9999999999.99",
                            ],
                        ),
                    ]
                ),
                rng.choice(["type1"] * 9 + ["TYPE1", "type1 ", "type3", None]),
                rng.choice(
                    [
                        None,
                        "big",
                        "big",
                        rng.choice(["", "Z", "a", "é", "😀", "�", *"bcdefghijk"]),
                    ]
                ),
                rng.choice([None, None, "inv1", f"inv{rng.randint(0, 420)}"]),
                day + timedelta(hours=40, microseconds=rng.choice([-9, 0, 1, 10**12])),
            )
        )
    return (
        rows + rows[::10] + [(*row[:-1], datetime(2024, 10, 1)) for row in rows[::25]]
    )
