import math
from collections import Counter

from depotcast.domain import DEMAND, EQUIPMENT, LOCATIONS
from depotcast.jobs.explore import explore_demand
from depotcast.operators import demand, exploration, segments
from depotcast.plans.demand import calibrate_demand_factors
from tests.builders import clean, depot, item, series
from tests.comparison import assert_matches_sql, assert_rows, fetch_sql_rows


def test_tied_categories_share_rank_and_sku_ties_break_by_id(spark):
    totals = {"B": 9, "A": 9, "C": 4}
    panel_df = clean(
        spark, DEMAND, [series([units], sku)[0] for sku, units in totals.items()]
    )
    equipment_df = clean(
        spark, EQUIPMENT, [item(sku, equipment_category=sku) for sku in totals]
    )
    assert_rows(
        demand.rank_categories(panel_df, equipment_df),
        [("A", 9, 1), ("B", 9, 1), ("C", 4, 3)],
    )
    assert demand.top_skus(panel_df, equipment_df, count=1).first().sku_id == "A"


def test_population_and_sample_cv_differ(spark):
    panel_df = clean(
        spark, DEMAND, series([2, 4, 4, 4, 5, 5, 7, 9]) + series([0, 0], "idle")
    )
    equipment_df = clean(spark, EQUIPMENT, [item("A"), item("idle")])
    assert demand.rank_skus_by_population_cv(panel_df, equipment_df).collect() == [
        ("A", "Item A", 5.0, 2.0, 0.4),
        ("idle", "Item idle", 0.0, 0.0, None),
    ]
    sample_stddev = math.sqrt(32 / 7)
    assert_rows(
        exploration.rank_skus_by_sample_cv(panel_df, equipment_df, count=1),
        [("A", 5.0, sample_stddev, sample_stddev / 5, "Item A")],
    )


def test_location_comparison_rounds_half_up_and_counts_zero_demand_skus(spark):
    panel_df = clean(spark, DEMAND, series([1]) + series([0] * 7, "idle"))
    comparison_df = demand.compare_locations(
        panel_df, clean(spark, LOCATIONS, [depot()])
    )
    assert_rows(comparison_df, [("Depot X", 1, 0.13, 2)])


def test_last_histogram_bin_includes_upper_bound(spark):
    bins = exploration.demand_histogram(
        clean(spark, DEMAND, series(range(56, 61)))
    ).collect()
    assert [row.row_count for row in bins] == [0] * 28 + [3]
    assert bins[-1][:2] == (56, 58)


def test_calibration_matches_python_reference(spark, odd_dir):
    rows = [
        (row[0], (row[-1], row[3], row[4]), row[7])
        for row in fetch_sql_rows("demand_with_category", odd_dir)
        if row[-1] is not None
    ]

    def fit_factors(key_index, fixed_factors):
        units, weights = Counter(), Counter()
        for row in rows:
            units[row[key_index]] += row[2]
            weights[row[key_index]] += fixed_factors[row[1 - key_index]]
        return {
            key: units[key] / total if total else 0.0 for key, total in weights.items()
        }

    row_counts = Counter(segment for _, segment, _ in rows)
    factors = dict.fromkeys(row_counts, 1.0)
    for _ in range(10):
        factors = fit_factors(1, fit_factors(0, factors))
    expected = [
        (*segment, row_counts[segment], factor) for segment, factor in factors.items()
    ]
    assert_rows(calibrate_demand_factors(spark, odd_dir), expected)


def test_exploration_writes_one_table_per_chart(spark, odd_dir, tmp_path):
    explore_demand(spark, odd_dir, str(tmp_path))
    table_paths = list((tmp_path / "exploration").iterdir())
    assert len(table_paths) == 7
    for path in table_paths:
        assert_matches_sql(spark.read.parquet(str(path)), path.name, odd_dir)


def test_abc_classes_split_at_cumulative_share_thresholds(spark):
    totals = {"P": 70, "Q": 10, "R": 9, "S": 7, "T": 4}
    panel_df = clean(
        spark, DEMAND, [series([units], sku)[0] for sku, units in totals.items()]
    )
    classes_df = segments.classify_skus_by_value(
        panel_df, clean(spark, EQUIPMENT, map(item, totals))
    )
    assert_rows(classes_df.select("sku_id", "value_class"), zip(totals, "AABBC"))


def test_classifies_each_demand_pattern(spark):
    examples = {
        "smooth": [4, 5, 4, 5],
        "erratic": [1, 20, 1, 1],
        "intermittent": [0, 4, 0, 5],
        "lumpy": [0, 1, 0, 20],
        "no demand": [0, 0],
    }
    rows = [row for name, units in examples.items() for row in series(units, name)]
    patterns_df = segments.classify_demand_patterns(clean(spark, DEMAND, rows))
    assert_rows(patterns_df.select("sku_id", "pattern"), zip(examples, examples))
