import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from depotcast.operators import relational, skew
from tests.builders import create_dataframe
from tests.comparison import assert_rows


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = create_dataframe(
        spark, "k string, n int, a string, b int", [("k", 2, "x", 1), ("k", 1, None, 5)]
    )
    assert_rows(relational.first_per_key(df, ["k"], "n"), [("k", 1, None, 5)])
    assert_rows(relational.last_per_key(df, ["k"], "n"), [("k", 2, "x", 1)])


@pytest.mark.parametrize(
    ("hot_columns", "partitioning"),
    [([], ["a"]), (["a"], ["a", "b"]), (["a", "b"], [])],
)
def test_key_skew_changes_partitioning_but_not_results(
    spark, hot_columns, partitioning
):
    def generate_key(column, row_index):
        is_hot = column in hot_columns and row_index % 3 == 0
        return 0 if is_hot else row_index % {"a": 500, "b": 1000}[column]

    rows = [(generate_key("a", n), generate_key("b", n), n) for n in range(30_000)]
    df = create_dataframe(spark, "a int, b int, n int", reversed(rows))
    assert skew.find_unskewed_prefix(df, ["a", "b"]) == partitioning
    first_index_by_key = {(a, b): n for a, b, n in reversed(rows)}
    marked_df = relational.mark_duplicates(df, ["a", "b"], "n", partitioning)
    assert_rows(
        marked_df, [(a, b, n, n > first_index_by_key[a, b]) for a, b, n in rows]
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_continue_across_range_partitions(spark):
    rng = random.Random(1)
    group_sizes = {"large": 500, "small": 3, "single": 1}
    expected = []
    for group, size in group_sizes.items():
        positions = sorted(rng.sample(range(-(2**61), 2**61), size))
        amounts = [rng.randint(0, 9) for _ in positions]
        expected += zip([group] * size, positions, amounts, accumulate(amounts))
    shuffled_rows = [row[:3] for row in rng.sample(expected, len(expected))]
    df = create_dataframe(spark, "g string, position long, amount long", shuffled_rows)
    totals_df = relational.with_running_total(
        df, "total", col("amount"), ["position"], ["g"]
    )
    assert_rows(totals_df, expected)


def test_with_row_number_handles_empty_input(spark):
    assert_rows(relational.with_row_number(spark.range(0), "ordinal", ["id"]), [])
