"""Fixed schemas of the topic tables and of the payloads carried in them.

Schemas are applied on read and never inferred: missing JSON fields become null and unknown fields
are dropped.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Record envelope of every topic table: producer key, payload text, event time, position.
ENVELOPE = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("ts", TimestampType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)

# One scheduled delivery; all four fields are text, `time` is a zone-less due time.
DELIVERY_FIELDS = ("uuid", "queue", "context", "time")
DELIVERY = StructType([StructField(name, StringType()) for name in DELIVERY_FIELDS])
DELIVERY_BATCH = ArrayType(DELIVERY)

# A log line `{"message": ...}` and a batch of them.
LOG_ENTRY = StructType([StructField("message", StringType())])
LOG_BATCH = ArrayType(LOG_ENTRY)

# Key under which a windowed result is published.
WINDOWED_KEY_TEXT = StructType(
    [
        StructField("key", StringType()),
        StructField("window_start", StringType()),
        StructField("window_end", StringType()),
    ]
)

# History of consumer positions.
COMMITTED_OFFSETS = StructType(
    [
        StructField("application_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

# Names of the topic tables.
TOPICS = ("messages", "delivery_requests", "delivery_batches")
