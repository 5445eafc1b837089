"""Small synthetic input tables that cover every kind of data quality issue for the tests."""

import math
import random
from datetime import timedelta

from depotcast import domain, schemas
from tests.builders import (
    booking,
    demand,
    depot,
    item,
    week_timestamp,
    add_line_numbers,
    shelf_count,
    schedule_row,
    stock,
    week,
)

WEEKS = range(-6, 26)
# The last two sort differently by code point than by UTF-16 unit.
SKUS = [
    "A",
    "a",
    "B",
    "C",
    "D",
    "E",
    "F",
    "G",
    "H",
    "I",
    "J",
    "K",
    "L",
    "\uff21",
    "\U0001f3a5",
]
LOCATIONS = ["X", "Y", "Z", "unnamed", "closed"]
PADDING = [" ", "\t", "\u00a0", "\u3000", " \u2003"]


def _corrupt_row(
    rng: random.Random, row: dict, protected_columns=(), rate=0.02
) -> dict:
    """Return a copy of the row with some values padded, blank, lower-case, negative or null."""

    def corrupt_value(value):
        if isinstance(value, str):
            padded = rng.choice(PADDING) + value, value + rng.choice(PADDING)
            return rng.choice([*padded, *padded, value.lower(), " ", None])
        return rng.choice([None, -1 if isinstance(value, int) else None])

    return {
        column: (
            corrupt_value(value)
            if column not in protected_columns and rng.random() < rate
            else value
        )
        for column, value in row.items()
    }


def _add_duplicates(
    rng: random.Random, rows: list[dict], floods: int = 0
) -> list[dict]:
    """Return the rows shuffled with duplicates, skewed so one row makes up at least a third."""
    with_duplicates = rows + rng.sample(rows, len(rows) // 10)
    with_duplicates += [rows[0]] * max(floods, len(with_duplicates) // 2)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_equipment(rng: random.Random) -> list[dict]:
    dirty_rows = [
        item(" A\t", equipment_name='Kit, "large"\\\nsecond line'),
        item("B", equipment_category=None),
        item("C", equipment_category="camera", supplier=" "),
        item("D", unit_cost=math.nan),
        item("E", popularity_factor=math.inf, equipment_name=None),
        item("F", lead_time_days=0),
        item(None),
        item("\u00a0"),
    ]
    valid_rows = [
        item(
            sku,
            equipment_category=rng.choice(["Camera", "Lens", "Grip"]),
            unit_cost=rng.uniform(10, 900),
            supplier=rng.choice(["North", "South"]),
            lead_time_days=rng.randint(2, 30),
            popularity_factor=rng.uniform(0.5, 2),
        )
        for sku in SKUS
        if sku != "L"
    ]
    return dirty_rows + valid_rows


def _generate_schedule(rng: random.Random) -> dict[tuple, dict]:
    def make_entry(location, week_index):
        count = rng.choice([0, 1, 1, 2, 3])
        return schedule_row(
            week_index,
            location,
            production_count=count,
            production_type=rng.choice(domain.PRODUCTION_TYPES) if count else None,
            production_size=rng.choice(domain.PRODUCTION_SIZES) if count else None,
        )

    weeks = range(WEEKS.start, WEEKS.stop + 5)
    return {
        (location, n): make_entry(location, n) for location in LOCATIONS for n in weeks
    }


def _generate_demand(
    rng: random.Random, series_keys: list[tuple], schedule: dict
) -> list[dict]:
    size_factors = {None: 0.1, "Small": 1, "Medium": 2, "Large": 5}
    rows = []
    for sku, location in series_keys:
        level = 0 if sku == "K" else SKUS.index(sku) % 5 + 1
        start_week = rng.choice([WEEKS.start] * 5 + [5, 20])
        end_week = rng.choice([WEEKS.stop] * 6 + [12])
        for week_index in range(22 if sku == "J" else start_week, end_week):
            entry = schedule[location, week_index]
            units = round(
                level * size_factors[entry["production_size"]] * rng.uniform(0.7, 1.3)
            )
            bulk_units = 50 if rng.random() < 0.005 else 0
            rows.append(demand(week_index, units + bulk_units, sku, location) | entry)
    return rng.sample(rows, len(rows) * 19 // 20)


def _to_csv_lines(rows: list[dict]) -> list[dict]:
    def format_row(row):
        return ",".join(
            "" if row[c] is None else str(row[c]) for c in schemas.DEMAND.names
        )

    lines = [
        ",".join(schemas.DEMAND.names),
        *map(format_row, rows),
        "",
        "A,X,2025-02-30,,,0,Winter,1",
    ]
    lines += [
        '"A, ""B""",X,2025-01-06,"",,0,Winter,1',
        'A,"X,2025-01-06,,,0,Winter,1',
        "A,X",
    ]
    return [{"file_name": "agency.csv", "raw_line": line} for line in lines]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    series_keys = [
        (sku, location)
        for sku in SKUS
        for location in ["X", *rng.sample(LOCATIONS[1:], 2)]
    ]
    schedule = _generate_schedule(rng)
    panel = _generate_demand(rng, series_keys, schedule)
    conflicts = [
        row | {"units_requested": rng.randint(-2, 9)} for row in rng.sample(panel, 60)
    ]
    bad_date_rows = [
        demand(0, 3, week_start_date=week(20) + timedelta(days=2)),
        demand(WEEKS.stop + 3, -1),
    ]
    raw_demand = [_corrupt_row(rng, row) for row in panel + conflicts] + bad_date_rows

    def random_timestamp(first_week=WEEKS.start):
        return week_timestamp(
            rng.randrange(first_week, WEEKS.stop), hours=rng.randrange(0, 168, 12)
        )

    bookings = []
    for request_id in range(400):
        requested_at = random_timestamp()
        received_at = requested_at + timedelta(days=rng.choice([0, 0, 0, 1, 14, 15]))
        row = booking(
            request_id, requested_at, rng.randint(0, 6), *rng.choice(series_keys)
        )
        bookings.append(
            _corrupt_row(rng, row, ["request_id"]) | {"received_at": received_at}
        )

    corrections = [
        _corrupt_row(rng, row | {"units_requested": rng.randint(0, 4)}, rate=0.04)
        | {
            "change_id": n,
            "change_type": rng.choice(["upsert"] * 5 + ["delete", "Delete", None]),
        }
        for n, row in enumerate(
            rng.choices(panel[:80] + [demand(WEEKS.stop, 1)] * 5, k=120)
        )
    ]
    stock_counts = [
        _corrupt_row(
            rng,
            shelf_count(n, random_timestamp(25), rng.randint(0, 40), *key),
            ["count_id"],
        )
        for n, key in enumerate(rng.choices(series_keys[3:], k=200))
    ]
    factors = [0.0, 0.5, 1.25, 2.0, 3.1, None, math.nan]
    targets = [
        {"sku_id": sku, "location_id": location, "stocking_factor": rng.choice(factors)}
        for sku, location in series_keys[2:]
    ]
    schedule_rows = [
        _corrupt_row(rng, row, domain.PANEL_KEY) for row in schedule.values()
    ]
    affinities = dict(zip(domain.TYPE_COLUMNS.values(), [1.4, 1.1, 0.9, 0.7, 0.0]))
    inventory = [
        stock(rng.randint(0, 45), *key)
        for key in series_keys[1:] + series_keys[5:10] + [("M", "X")]
    ]
    return {
        domain.EQUIPMENT: _generate_equipment(rng),
        domain.LOCATIONS: [
            depot("X "),
            depot("X", location_name="Renamed"),
            depot("Y", location_name="Shared"),
            depot("Z", location_name="\tShared"),
            depot("unnamed", location_name=None),
            depot(None),
        ],
        # Add enough duplicates to trigger the hot-key plan during cleaning.
        domain.DEMAND: add_line_numbers(_add_duplicates(rng, raw_demand, floods=5_000)),
        domain.INVENTORY: [_corrupt_row(rng, row, rate=0.05) for row in inventory],
        domain.DEMAND_LINES: _to_csv_lines(raw_demand[:100]),
        domain.REQUESTS: _add_duplicates(rng, bookings),
        domain.CORRECTIONS: _add_duplicates(rng, corrections),
        domain.STOCK_COUNTS: _add_duplicates(rng, stock_counts),
        domain.STOCKING_TARGETS: _add_duplicates(rng, targets),
        domain.SCHEDULE: _add_duplicates(
            rng, rng.sample(schedule_rows, len(schedule_rows) - 8)
        ),
        domain.DEMAND_FACTORS: [
            {"equipment_category": "Camera", "baseline_rate": 3.0} | affinities,
            {"equipment_category": "Lens", "baseline_rate": 5.5} | affinities,
        ],
    }
