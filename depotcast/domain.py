"""Domain constants: table names, key columns and allowed categorical values.

A *series* is one SKU at one location. The *panel* holds one row per series and week.
"""

EQUIPMENT = "dim_equipment"
LOCATIONS = "dim_location"
DEMAND = "fact_demand_weekly"
INVENTORY = "inventory_snapshot"
FORECASTS = "forecast_results"
RECOMMENDATIONS = "inventory_recommendations"

DEMAND_LINES = "demand_csv_lines"
REQUESTS = "rental_requests"
CORRECTIONS = "demand_corrections"
STOCK_COUNTS = "stock_counts"
STOCKING_TARGETS = "stocking_targets"
SCHEDULE = "production_schedule"
DEMAND_FACTORS = "demand_factors"

LINE_NO = "line_no"
SKU = "sku_id"
LOCATION = "location_id"
WEEK = "week_start_date"
UNITS = "units_requested"
STOCK = "on_hand_qty"
CATEGORY = "equipment_category"

SERIES_KEY = [SKU, LOCATION]
PANEL_KEY = [SKU, LOCATION, WEEK]

# The four raw input tables of a planning run and their expected primary keys.
RAW_KEYS = {
    EQUIPMENT: [SKU],
    LOCATIONS: [LOCATION],
    DEMAND: PANEL_KEY,
    INVENTORY: SERIES_KEY,
}

# Valid values for the categorical columns.
CATEGORIES = (
    "Camera",
    "Lens",
    "Lighting",
    "Audio",
    "Grip",
    "Battery",
    "Monitor",
    "Drone",
)
PRODUCTION_TYPES = (
    "Feature Film",
    "Television",
    "Commercial",
    "Documentary",
    "Music Video",
)
PRODUCTION_SIZES = ("Small", "Medium", "Large")
SEASONS = ("Winter", "Spring", "Summer", "Fall")
IDLE_LABEL = "No Active Production"

# Snake-case column names for tables pivoted by production type.
TYPE_COLUMNS = {label: label.lower().replace(" ", "_") for label in PRODUCTION_TYPES}

# Forecast columns and the model display names used in reports.
NAIVE = "naive_forecast"
MOVING_AVERAGE = "ma4_forecast"
RANDOM_FOREST = "rf_forecast"
MODEL_NAMES = {
    NAIVE: "Naive (last week)",
    MOVING_AVERAGE: "4-week Moving Average",
    RANDOM_FOREST: "Random Forest",
}

# Stockout risk, most urgent first.
CRITICAL = "Critical"
REORDER_NOW = "Reorder Now"
OK = "OK"
RISK_STATUSES = (CRITICAL, REORDER_NOW, OK)
