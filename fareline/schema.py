"""Column names, column groups and schemas for fare records."""

# Categorical columns, in the order they appear in files and messages.
CATEGORICAL_COLUMNS = (
    "airline",
    "flight",
    "source_city",
    "departure_time",
    "stops",
    "arrival_time",
    "destination_city",
    "class",
)

# The same columns in feature vector order, where class precedes destination_city.
CATEGORICAL_FEATURES = (
    "airline",
    "flight",
    "source_city",
    "departure_time",
    "stops",
    "arrival_time",
    "class",
    "destination_city",
)

NUMERIC_FEATURES = ("duration", "days_left")
NUMERIC_COLUMNS = (*NUMERIC_FEATURES, "price")
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
FARE_COLUMNS = ("row_index", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)

# Output column names for first-seen encoding, frequency indexing and scaling.
CODE_COLUMNS = {name: f"{name}_code" for name in CATEGORICAL_COLUMNS}
INDEXED_COLUMNS = {name: f"{name}_indexed" for name in CATEGORICAL_FEATURES}
SCALED_COLUMNS = {name: f"{name}_scaled" for name in NUMERIC_FEATURES}
FEATURE_COLUMNS = {**INDEXED_COLUMNS, **SCALED_COLUMNS}

# The row number is unnamed in the CSV header; these are its names in raw tables and in messages.
CSV_ROW_NUMBER = "_c0"
JSON_ROW_NUMBER = "Unnamed: 0"
RAW_COLUMNS = (CSV_ROW_NUMBER, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)

# Fields required for a raw row to enter the silver layer, in validation order.
REQUIRED_FIELDS = ("days_left", "destination_city", "flight")

FARE_TYPES = {
    "row_index": "bigint",
    **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
    "duration": "double",
    "days_left": "int",
    "price": "int",
}

FARE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FARE_TYPES.items())
ENCODED_FARE_SCHEMA = FARE_SCHEMA.replace(" string", " int")
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_key string, payload string, sent_at timestamp_ntz"
)
CODE_SCHEMA = "column_name string, category string, code bigint"
FIRST_SEEN_SCHEMA = f"{CODE_SCHEMA}, first_offset bigint"
EXPERIMENT_SCHEMA = "experiment string, created_at timestamp_ntz"
REPORT_SCHEMA = "run_id string, experiment string, metric string, metric_value double, logged_at timestamp_ntz"
