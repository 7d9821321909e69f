"""Column names and schemas for the customer tables. Jobs pass these names to operators as arguments."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "customerid"
RAW_LABEL = "churnstring"
LABEL = "churn"
PROBABILITY = "probability"
PREDICTION = "predictions"

# The fields of a customer export, in file order.
RAW_COLUMNS = (
    KEY,
    "gender",
    "seniorcitizen",
    "partner",
    "dependents",
    "tenure",
    "phoneservice",
    "multiplelines",
    "internetservice",
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
    "contract",
    "paperlessbilling",
    "paymentmethod",
    "monthlycharges",
    "totalcharges",
    RAW_LABEL,
)
NUMERIC_COLUMNS = ("seniorcitizen", "tenure", "monthlycharges", "totalcharges")
CATEGORICAL_COLUMNS = tuple(
    name for name in RAW_COLUMNS if name not in (KEY, RAW_LABEL, *NUMERIC_COLUMNS)
)

# Required for training. Categorical columns are optional because a missing category encodes as all zeros.
REQUIRED_COLUMNS = (KEY, *NUMERIC_COLUMNS, LABEL)

# Slices on which a model must pass validation before release, as column names and as a model version tag.
SLICE_COLUMNS = ("seniorcitizen", "gender_female")
SLICE_TAG = "seniorCitizen,gender_Female"

MODEL_NAME = "churn"

# Sort keys that determine the latest update or prediction.
UPDATE_ORDER = ("updated_at", "update_id")
PREDICTION_ORDER = ("scored_at", "prediction_id")

RAW_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in NUMERIC_COLUMNS else StringType())
        for name in RAW_COLUMNS
    ]
)

UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("arrived_at", TimestampNTZType()),
        *RAW_SCHEMA,
    ]
)

# The subset of prediction log columns that the monitoring streams read.
PREDICTION_EVENT_SCHEMA = (
    "prediction_id bigint, model_id bigint, scored_at timestamp_ntz, customerid string, "
    "seniorcitizen double, gender_female bigint, churn int, probability double, predictions double"
)
