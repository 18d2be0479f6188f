"""Record layouts used throughout the package (Spark DDL strings and StructTypes)."""

from pyspark.sql import types as T

# Typed position event, as landed by the ingest job.
POSITION_EVENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("ballId", T.StringType()),
        T.StructField("timestampMs", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("vx", T.DoubleType()),
        T.StructField("vy", T.DoubleType()),
    ]
)

# Typed collision event.
COLLISION_EVENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("ballAId", T.StringType()),
        T.StructField("ballBId", T.StringType()),
        T.StructField("timestampMs", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("relativeSpeed", T.DoubleType()),
    ]
)

# Raw topic delivery.
RAW_RECORD = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("record_time", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# One ball update: a position (collision false, measures set) or one side of a collision
# (collision true, measures null). seq is the arrival order, side 1 marks ball B.
UPDATE = T.StructType(
    [
        T.StructField("sessionId", T.StringType()),
        T.StructField("ballId", T.StringType()),
        T.StructField("timestampMs", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("collision", T.BooleanType()),
        T.StructField("seq", T.LongType()),
        T.StructField("side", T.IntegerType()),
    ]
)
UPDATE_COLUMNS = [f.name for f in UPDATE.fields]

# Per-update analytics row (the output record plus its ordering columns).
ANALYTICS = T.StructType(
    [
        T.StructField("sessionId", T.StringType()),
        T.StructField("ballId", T.StringType()),
        T.StructField("timestampMs", T.LongType()),
        T.StructField("latestX", T.DoubleType()),
        T.StructField("latestY", T.DoubleType()),
        T.StructField("currentSpeed", T.DoubleType()),
        T.StructField("avgSpeed10s", T.DoubleType()),
        T.StructField("collisionsCount30s", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("side", T.IntegerType()),
    ]
)
ANALYTICS_COLUMNS = [f.name for f in ANALYTICS.fields]

# The eight fields of the published output record.
OUTPUT_FIELDS = [
    "sessionId",
    "ballId",
    "timestampMs",
    "latestX",
    "latestY",
    "currentSpeed",
    "avgSpeed10s",
    "collisionsCount30s",
]

SPEED_SAMPLE = T.StructType(
    [T.StructField("timestampMs", T.LongType()), T.StructField("speed", T.DoubleType())]
)

# Stored per-ball state.
BALL_STATE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("ballId", T.StringType()),
        T.StructField("latestTimestampMs", T.LongType()),
        T.StructField("latestX", T.DoubleType()),
        T.StructField("latestY", T.DoubleType()),
        T.StructField("currentSpeed", T.DoubleType()),
        T.StructField("speedSamples", T.ArrayType(SPEED_SAMPLE)),
        T.StructField("collisionTimestamps", T.ArrayType(T.LongType())),
        T.StructField("speedSum10s", T.DoubleType()),
    ]
)
BALL_STATE_COLUMNS = [f.name for f in BALL_STATE.fields]

# Default trailing window lengths in milliseconds.
SPEED_WINDOW_MS = 10_000
COLLISION_WINDOW_MS = 30_000
