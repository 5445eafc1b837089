import math

import numpy as np
import pytest

from depotcast import schemas
from depotcast.domain import DEMAND, PANEL_KEY, RAW_KEYS
from depotcast.plans import quality
from tests.builders import demand, raw
from tests.comparison import assert_rows
from tests.odd_business import generate_dirty_tables


def test_approx_cardinality_ignores_nulls_and_duplicates(spark, odd_dir):
    keys = [
        [row[column] for column in PANEL_KEY] for row in generate_dirty_tables()[DEMAND]
    ]
    key_indices = {
        "skus": [0],
        "locations": [1],
        "weeks": [2],
        "series": [0, 1],
        "keys": [0, 1, 2],
    }
    estimates = quality.approx_cardinality(spark, odd_dir).collect()
    assert [row.measure for row in estimates] == list(key_indices)
    for row in estimates:
        values = [
            tuple(key[index] for index in key_indices[row.measure]) for key in keys
        ]
        non_null_values = [value for value in values if None not in value]
        assert row.rows_counted == len(non_null_values)
        assert row.estimate == pytest.approx(len(set(non_null_values)), rel=0.02)


def test_table_shape_lists_every_column(spark, odd_dir):
    tables = generate_dirty_tables()
    expected = [
        (
            name,
            position,
            field.name,
            field.dataType.simpleString(),
            len(tables[name]),
            len(schema),
        )
        for name, schema in schemas.INPUTS.items()
        if name in RAW_KEYS
        for position, field in enumerate(schema, start=1)
    ]
    assert_rows(quality.table_shape(spark, odd_dir), expected)
