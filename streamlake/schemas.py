"""Schemas of the records, the output table and the stream logs."""

from pyspark.sql import types as T

# The four fields every uploaded record is decoded against.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("value", T.IntegerType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Timestamp text that counts: ISO dates and times with or without an offset, a blank allowed for
# the T.  Without a pattern, Spark also reads a time alone as today and accepts region names.
TIMESTAMP_PATTERN = "yyyy-MM-dd[['T'][ ]HH:mm[:ss[.SSSSSSSSS]]][XXX][XX][X]"
RECORD_OPTIONS = {"mode": "PERMISSIVE", "timestampFormat": TIMESTAMP_PATTERN}

# The date parts are partition folders, not columns inside the files.
PARTITION_COLUMNS = ("year", "month", "day")

OUTPUT_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField("processed_at", T.TimestampType(), True),
        T.StructField("processing_status", T.StringType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS]
)

OUTPUT_COLUMNS = tuple(f.name for f in OUTPUT_SCHEMA.fields)

# Default file cap per micro-batch when a stream sets none.
DEFAULT_MAX_FILES = 20000

# Sub-second digits the sink keeps when no format is given: milliseconds.
DEFAULT_OUTPUT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
# Full precision, for landing records that must round-trip exactly.
MICROS_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

PROGRESS_SOURCE = T.StructType(
    [
        T.StructField("description", T.StringType()),
        T.StructField("startOffset", T.StringType()),
        T.StructField("endOffset", T.StringType()),
        T.StructField("numInputRows", T.LongType()),
        T.StructField("inputRowsPerSecond", T.DoubleType()),
    ]
)

DURATION_FIELDS = ("addBatch", "getBatch", "latestOffset", "queryPlanning", "triggerExecution", "walCommit")

# One StreamingQueryProgress per row, as its JSON reads with these fields.
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("runId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("batchId", T.LongType()),
        T.StructField("numInputRows", T.LongType()),
        T.StructField("inputRowsPerSecond", T.DoubleType()),
        T.StructField("processedRowsPerSecond", T.DoubleType()),
        T.StructField("durationMs", T.StructType([T.StructField(f, T.LongType()) for f in DURATION_FIELDS])),
        T.StructField("sources", T.ArrayType(PROGRESS_SOURCE)),
        T.StructField(
            "sink",
            T.StructType([T.StructField("description", T.StringType()), T.StructField("numOutputRows", T.LongType())]),
        ),
    ]
)

LIFECYCLE_SCHEMA = T.StructType(
    [
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("exception", T.StringType()),
    ]
)
