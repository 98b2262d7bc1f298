"""Column names, types and monitoring rules of the fleet tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Engine telemetry: the 26 reading columns, in their fixed order.
READING_COLUMNS = [
    "unit_id", "time_in_cycles", "setting_1", "setting_2", "setting_3", "t2", "t24", "t30", "t50",
    "p2", "p15", "p30", "nf", "nc", "epr", "ps30", "phi", "nrf", "nrc", "bpr", "farb", "htbleed",
    "nf_dmd", "pcrfr_dmd", "w31", "w32",
]
KEY_COLUMNS = ["unit_id", "time_in_cycles"]
VALUE_COLUMNS = READING_COLUMNS[2:]

# The eight nominally constant columns, which the reduced form drops.
CONSTANT_COLUMNS = ["setting_3", "t2", "p2", "epr", "farb", "nf_dmd", "p15", "pcrfr_dmd"]

# The reduced form: 18 columns in table order.
REDUCED_COLUMNS = [c for c in READING_COLUMNS if c not in CONSTANT_COLUMNS]
REDUCED_VALUE_COLUMNS = REDUCED_COLUMNS[2:]

# The 14 drifting sensor signals that are denoised and profiled.
SIGNAL_COLUMNS = ["t24", "t30", "t50", "p30", "nf", "nc", "ps30", "phi", "nrf", "nrc", "bpr",
                  "htbleed", "w31", "w32"]

# Model features: cycle, two settings and the 14 signals (17 columns).
FEATURE_COLUMNS = ["time_in_cycles", "setting_1", "setting_2"] + SIGNAL_COLUMNS

# Monitoring rules, in order: a column and either the exact value it must equal
# or the inclusive (low, high) range it must lie in.
ALERT_RULES = [
    ("setting_3", 100.0),
    ("t2", 518.67),
    ("p2", 14.62),
    ("epr", 1.3),
    ("farb", 0.03),
    ("nf_dmd", 2388.0),
    ("pcrfr_dmd", 100.0),
    ("p15", (21.60, 21.61)),
]

READING_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in KEY_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS]
)
REDUCED_SCHEMA = T.StructType([f for f in READING_SCHEMA.fields if f.name in REDUCED_COLUMNS])

# Operational tables: name -> DDL schema. The first column is the table's key.
OPERATIONAL_SCHEMAS = {
    "products": "product_id BIGINT, product_type STRING, manufacturer_name STRING, location STRING, "
                "contact_info STRING",
    "airports": "airport_id BIGINT, airport_name STRING, location STRING",
    "technicians": "technician_id BIGINT, technician_name STRING, specialty STRING, airport_id BIGINT",
    "engines": "engine_id BIGINT, engine_model STRING, engine_type STRING, component_name STRING, "
               "component_type STRING, manufacture_date DATE",
    "maintenance_actions": "maintenance_id BIGINT, engine_id BIGINT, technician_id BIGINT, "
                           "action_taken STRING, date DATE",
    "engine_orders": "order_id BIGINT, engine_id BIGINT, order_amount DECIMAL(18,2), order_date DATE, "
                     "airport_id BIGINT, product_id BIGINT",
    "shipments": "shipment_id BIGINT, airport_id BIGINT, engine_id BIGINT, order_id BIGINT, "
                 "shipment_date DATE",
}

# Load order of the operational tables: dimensions first, then facts.
LOAD_ORDER = ["products", "airports", "technicians", "engines", "maintenance_actions",
              "engine_orders", "shipments"]

# Foreign keys of the operational schema: (source table, column, target table).
REFERENCES = [
    ("technicians", "airport_id", "airports"),
    ("maintenance_actions", "engine_id", "engines"),
    ("maintenance_actions", "technician_id", "technicians"),
    ("engine_orders", "engine_id", "engines"),
    ("engine_orders", "airport_id", "airports"),
    ("engine_orders", "product_id", "products"),
    ("shipments", "airport_id", "airports"),
    ("shipments", "engine_id", "engines"),
    ("shipments", "order_id", "engine_orders"),
]

# Issue log of the quality checks.
ISSUE_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("issue_details", T.StringType()),
    T.StructField("checked_at", T.TimestampNTZType()),
])
