"""Declared schemas of every table the engine reads or writes.

Types are declared once here and applied by name everywhere, so no job ever
depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a practice trace, in record order.
TRACE_FIELDS: tuple[str, ...] = (
    "user_id",
    "timestamp",
    "learning_language",
    "ui_language",
    "lexeme_id",
    "lexeme_string",
    "delta",
    "p_recall",
    "history_seen",
    "history_correct",
    "session_seen",
    "session_correct",
)

TEXT_FIELDS: tuple[str, ...] = (
    "user_id",
    "learning_language",
    "ui_language",
    "lexeme_id",
    "lexeme_string",
)
INTEGER_FIELDS: tuple[str, ...] = (
    "timestamp",
    "delta",
    "history_seen",
    "history_correct",
    "session_seen",
    "session_correct",
)
NUMBER_FIELDS: tuple[str, ...] = ("p_recall",)


def _field_type(name: str) -> T.DataType:
    if name in TEXT_FIELDS:
        return T.StringType()
    if name in INTEGER_FIELDS:
        return T.LongType()
    return T.DoubleType()


TRACE_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in TRACE_FIELDS])

# A stored raw trace: its ordinal, the twelve fields and the raw batch holding it.
RAW_TRACE_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), True)]
    + list(TRACE_SCHEMA.fields)
    + [T.StructField("batch_stamp", T.StringType(), True)]
)

# The application's learner history: a raw trace without the interface language.
LEARNER_HISTORY_SCHEMA = T.StructType(
    [f for f in RAW_TRACE_SCHEMA.fields if f.name != "ui_language"]
)

# The training table.
TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("learning_language", T.StringType(), True),
        T.StructField("lexeme_id", T.StringType(), True),
        T.StructField("p_recall", T.DoubleType(), True),
        T.StructField("accuracy_rate", T.DoubleType(), True),
        T.StructField("session_accuracy", T.DoubleType(), True),
        T.StructField("delta_days", T.DoubleType(), True),
    ]
)

# The dashboard's word difficulty table.
WORD_DIFFICULTY_SCHEMA = T.StructType(
    [
        T.StructField("lexeme_string", T.StringType(), True),
        T.StructField("avg_recall", T.DoubleType(), True),
        T.StructField("error_rate", T.DoubleType(), True),
        T.StructField("total_seen", T.LongType(), True),
    ]
)

# A topic message as a stream source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("last_modified", T.TimestampType(), True),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

# Label dictionaries in table form: one row per coded value.
DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("code", T.LongType(), True),
    ]
)

# The categorical columns the recall model codes as integers.
CATEGORICAL_COLUMNS: tuple[str, ...] = ("user_id", "learning_language", "lexeme_id")

# Model features in order; the first three are dictionary codes.
FEATURE_COLUMNS: tuple[str, ...] = (
    "user_id",
    "learning_language",
    "lexeme_id",
    "accuracy_rate",
    "session_accuracy",
    "delta_days",
)


def conform(df, schema: T.StructType):
    """Select the schema's columns by name and cast each to its declared type."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
