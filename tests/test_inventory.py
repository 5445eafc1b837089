import pytest

from depotcast.domain import DEMAND, EQUIPMENT, INVENTORY, LOCATIONS
from depotcast.operators import cover, policy, schedule, transfers
from depotcast.settings import PlanningSettings
from tests.builders import clean, depot, create_dataframe, item, series, stock, week
from tests.comparison import assert_rows


def compute_recommendations(spark, cases):
    """Return recommendations for (on-hand qty, mean forecast, lead time days, error stddev) tuples."""
    schema = (
        "on_hand_qty long, avg_weekly_forecast_demand double, lead_time_days int, "
        "std_error double, plan_status string"
    )
    return policy.build_recommendations(
        create_dataframe(spark, schema, [(*case, "ready") for case in cases])
    ).collect()


def test_recommendations_match_worked_examples(spark):
    examples = {
        (6, 3.95, 17, 4.068692): (10.43, "Critical", 14),
        (8, 3.69, 21, 2.356439): (6.71, "Reorder Now", 10),
        (13, 3.72, 7, 5.790860): (9.53, "Reorder Now", 0),
        (40, 3.45, 17, 4.068692): (10.43, "OK", 0),
    }
    recommendations = compute_recommendations(spark, examples)
    actual = [
        (row.safety_stock, row.risk_status, row.reorder_qty_recommended)
        for row in recommendations
    ]
    assert actual == list(examples.values())
    assert recommendations[0][4:9] == (2.43, 9.59, 10.43, 20.02, 1.52)


def test_order_quantities_round_half_to_even(spark):
    recommendations = compute_recommendations(
        spark, [(10, 10 + gap, 7, 0.0) for gap in (0.5, 1.5, 2.5, -3)]
    )
    assert [row.reorder_qty_recommended for row in recommendations] == [0, 2, 2, 0]


def test_risk_thresholds_are_exclusive(spark):
    cases = [(0, 1.0), (5, 5.0), (5, 5.001), (5, 0.0)]
    recommendations = compute_recommendations(
        spark, [(on_hand, forecast, 7, 0.0) for on_hand, forecast in cases]
    )
    assert [row.risk_status for row in recommendations] == [
        "Reorder Now",
        "OK",
        "Reorder Now",
        "OK",
    ]
    assert recommendations[2].reorder_point == 5.0
    assert recommendations[3].weeks_of_cover is None


@pytest.mark.parametrize("level", [0, 1, 95])
def test_service_level_must_be_a_probability(level):
    with pytest.raises(ValueError, match="between 0 and 1"):
        PlanningSettings(service_level=level)


def test_cover_uses_twelve_week_window_and_sorts_idle_series_first(spark):
    panel_df = clean(
        spark, DEMAND, series([900, None, *[2] * 11]) + series([0] * 13, "idle")
    )
    inventory_df = clean(spark, INVENTORY, [stock(5), stock(5, "idle")])
    cover_df = cover.weeks_of_cover(
        cover.recent_demand(panel_df, week(12)), inventory_df
    )
    assert_rows(
        cover_df, [("A", "X", 11, 2.0, 5, 2.5), ("idle", "X", 12, 0.0, 5, None)]
    )

    equipment_df = clean(spark, EQUIPMENT, [item("A"), item("idle")])
    locations_df = clean(spark, LOCATIONS, [depot()])
    assert (
        cover.get_lowest_cover(cover_df, equipment_df, locations_df).first().sku_id
        == "idle"
    )
    assert (
        cover.get_lowest_cover(cover_df, equipment_df, locations_df, idle_first=False)
        .first()
        .sku_id
        == "A"
    )


def test_shortage_is_flagged_too_late_only_within_lead_time(spark):
    schema = (
        "sku_id string, location_id string, week_start_date date, expected_demand double, "
        "on_hand_qty long, lead_time_days int"
    )
    weekly_demand = [99.0, 3.0, None, 0.5]
    cases = {"in time": (3, 14), "late": (3, 15), "enough": (4, 15)}
    rows = [
        (sku, "X", week(n), expected_demand, *case)
        for sku, case in cases.items()
        for n, expected_demand in enumerate(weekly_demand)
    ]
    assert_rows(
        schedule.upcoming_shortage(create_dataframe(spark, schema, rows), week(0)),
        [
            ("in time", "X", 3, 1, 3.5, week(3), False),
            ("late", "X", 3, 1, 3.5, week(3), True),
            ("enough", "X", 4, 1, 3.5, None, False),
        ],
    )


def test_transfers_fill_most_urgent_shortage_from_largest_surplus(spark):
    schema = (
        "sku_id string, location_id string, on_hand_qty long, reorder_point double, "
        "risk_status string, reorder_qty_recommended long"
    )
    recommendations = [
        ("A", "rich", 10, 5.2, "OK", 0),
        ("A", "modest", 8, 5.0, "OK", 0),
        ("A", "unlisted", 99, 5.0, "OK", 0),
        ("A", "low", 4, 13.0, "Reorder Now", 9),
        ("A", "empty", 1, 6.0, "Critical", 5),
        ("B", "empty", 1, 6.0, "Critical", 5),
    ]
    locations_df = clean(
        spark, LOCATIONS, map(depot, ["rich", "modest", "low", "empty"])
    )
    assert_rows(
        transfers.plan_transfers(
            create_dataframe(spark, schema, recommendations), locations_df
        ),
        [
            ("A", "rich", "empty", 4),
            ("A", "modest", "empty", 1),
            ("A", "modest", "low", 2),
        ],
    )
