"""Explicit schemas for all input and output tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from depotcast import domain

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


_LINE_NO = _schema(line_no=_LONG)
_SERIES_KEY = _schema(sku_id=_STRING, location_id=_STRING)

EQUIPMENT = _schema(
    sku_id=_STRING,
    equipment_name=_STRING,
    equipment_category=_STRING,
    unit_cost=_DOUBLE,
    supplier=_STRING,
    lead_time_days=_INT,
    popularity_factor=_DOUBLE,
)
LOCATIONS = _schema(location_id=_STRING, location_name=_STRING)
INVENTORY = _concat_schemas(_SERIES_KEY, _schema(on_hand_qty=_LONG))
DEMAND = _concat_schemas(
    _SERIES_KEY,
    _schema(
        week_start_date=_DATE,
        production_type=_STRING,
        production_size=_STRING,
        production_count=_LONG,
        season=_STRING,
        units_requested=_LONG,
    ),
)
CLEAN_DEMAND = _concat_schemas(
    DEMAND,
    _schema(
        is_production_active=BooleanType(),
        year=_INT,
        quarter=_INT,
        month=_INT,
        week_of_year=_INT,
    ),
)
CLEAN = {
    domain.EQUIPMENT: EQUIPMENT,
    domain.LOCATIONS: LOCATIONS,
    domain.DEMAND: CLEAN_DEMAND,
    domain.INVENTORY: INVENTORY,
}

_BASELINES = _schema(naive_forecast=_DOUBLE, ma4_forecast=_DOUBLE)
BASELINE_PREDICTIONS = _concat_schemas(
    _SERIES_KEY, _schema(week_start_date=_DATE, units_requested=_LONG), _BASELINES
)
FOREST_PREDICTIONS = _concat_schemas(BASELINE_PREDICTIONS, _schema(rf_forecast=_DOUBLE))
LABEL_FLAGS = _schema(flag=_INT, flag_name=_STRING, column_name=_STRING, label=_STRING)
SKU_FEATURES = _schema(
    sku_id=_STRING, sku_train_avg_demand=_DOUBLE, equipment_category=_STRING
)
FEATURE_IMPORTANCES = _schema(importance_rank=_INT, feature=_STRING, importance=_DOUBLE)
CATEGORY_ERRORS = _schema(
    equipment_category=_STRING,
    n_observations=_LONG,
    mean_error=_DOUBLE,
    std_error=_DOUBLE,
    mae=_DOUBLE,
    wape=_DOUBLE,
)

# Tables maintained by the update jobs. `in_base` flags keys that existed before any update.
_IN_BASE = _schema(in_base=BooleanType())
_CORRECTIONS = _concat_schemas(_schema(change_id=_LONG, change_type=_STRING), DEMAND)
APPLIED_CORRECTIONS = _concat_schemas(_CORRECTIONS, _IN_BASE)
COUNTED_INVENTORY = _concat_schemas(
    INVENTORY, _schema(counted_at=_TIMESTAMP_NTZ, count_id=_LONG), _IN_BASE
)

FORECAST_RESULTS = _concat_schemas(
    _SERIES_KEY,
    _schema(week_start_date=_DATE),
    _BASELINES,
    _schema(rf_forecast=_DOUBLE),
)
RECOMMENDATIONS = _concat_schemas(
    _SERIES_KEY,
    _schema(
        avg_weekly_forecast_demand=_DOUBLE,
        std_error=_DOUBLE,
        lead_time_weeks=_DOUBLE,
        lead_time_demand=_DOUBLE,
        safety_stock=_DOUBLE,
        reorder_point=_DOUBLE,
        weeks_of_cover=_DOUBLE,
        risk_status=_STRING,
        reorder_qty_recommended=_LONG,
    ),
)
ADVICE = _concat_schemas(
    RECOMMENDATIONS,
    _schema(
        on_hand_qty=_LONG,
        equipment_name=_STRING,
        equipment_category=_STRING,
        lead_time_days=_INT,
    ),
)
KPI_SUMMARY = _schema(
    equipment_category=_STRING,
    sku_locations=_LONG,
    critical_count=_LONG,
    reorder_now_count=_LONG,
    ok_count=_LONG,
    total_units_to_reorder=_LONG,
)

# Tables maintained by the streaming jobs.
SEEN_REQUESTS = _schema(request_id=_LONG, week_start_date=_DATE)
SEEN_COUNTS = _schema(count_id=_LONG, counted_at=_TIMESTAMP_NTZ)
WEEKLY_BOOKINGS = _concat_schemas(
    _SERIES_KEY,
    _schema(week_start_date=_DATE, request_count=_LONG, units_requested=_LONG),
)
PERIOD_BOOKINGS = _schema(
    equipment_category=_STRING,
    period_start=_DATE,
    request_count=_LONG,
    total_units=_LONG,
)
NEXT_WEEK_BASELINES = _concat_schemas(
    _SERIES_KEY,
    _schema(last_week=_DATE),
    _BASELINES,
    _schema(
        rolling_4wk_std=_DOUBLE,
        latest=ArrayType(_schema(week_start_date=_DATE, units_requested=_LONG)),
    ),
)
STOCK_RISK = _concat_schemas(
    _SERIES_KEY,
    _schema(
        counted_at=_TIMESTAMP_NTZ,
        count_id=_LONG,
        on_hand_qty=_LONG,
        risk_status=_STRING,
        planned_status=_STRING,
        critical_counts=_LONG,
    ),
)
WEEKLY_FAULTS = _schema(
    week_start_date=_DATE,
    row_count=_LONG,
    null_id_rows=_LONG,
    null_units_rows=_LONG,
    negative_rows=_LONG,
    unexplained_rows=_LONG,
    orphan_rows=_LONG,
)

# Raw input tables. `line_no` is a row's position in the source data.
INPUTS = {
    domain.EQUIPMENT: _concat_schemas(_LINE_NO, EQUIPMENT),
    domain.LOCATIONS: _concat_schemas(_LINE_NO, LOCATIONS),
    domain.DEMAND: _concat_schemas(_LINE_NO, DEMAND),
    domain.INVENTORY: _concat_schemas(_LINE_NO, INVENTORY),
    domain.DEMAND_LINES: _concat_schemas(
        _LINE_NO, _schema(file_name=_STRING, raw_line=_STRING)
    ),
    domain.REQUESTS: _concat_schemas(
        _schema(request_id=_LONG),
        _SERIES_KEY,
        _schema(
            requested_at=_TIMESTAMP_NTZ,
            received_at=_TIMESTAMP_NTZ,
            units=_LONG,
            note=_STRING,
        ),
    ),
    domain.CORRECTIONS: _CORRECTIONS,
    domain.STOCK_COUNTS: _concat_schemas(
        _schema(count_id=_LONG),
        _SERIES_KEY,
        _schema(counted_at=_TIMESTAMP_NTZ, on_hand_qty=_LONG),
    ),
    domain.STOCKING_TARGETS: _concat_schemas(
        _SERIES_KEY, _schema(stocking_factor=_DOUBLE)
    ),
    domain.SCHEDULE: _schema(
        location_id=_STRING,
        week_start_date=_DATE,
        production_count=_LONG,
        production_type=_STRING,
        production_size=_STRING,
    ),
    domain.DEMAND_FACTORS: _schema(
        equipment_category=_STRING,
        baseline_rate=_DOUBLE,
        **dict.fromkeys(domain.TYPE_COLUMNS.values(), _DOUBLE),
    ),
}
