"""Declared schemas of the landed tables, payloads and derived tables.

Counters are always 64-bit: channel view totals exceed 2^32, and a 32-bit type
chosen by inference would overflow as counts grow.
"""

from pyspark.sql import types as T

_S, _L, _TS, _I, _D, _B = (T.StringType(), T.LongType(), T.TimestampType(),
                           T.IntegerType(), T.DoubleType(), T.BooleanType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VIDEO_POLLS = _struct(
    ("fetch_id", _L), ("extraction_time", _TS), ("video_id", _S), ("channel_id", _S),
    ("title", _S), ("publish_date", _TS), ("view_count", _L), ("like_count", _L),
    ("comment_count", _L), ("landed_at", _TS),
)

CHANNEL_POLLS = _struct(
    ("fetch_id", _L), ("extraction_time", _TS), ("channel_id", _S), ("channel_name", _S),
    ("description", _S), ("published_at", _TS), ("view_count", _L),
    ("subscriber_count", _L), ("video_count", _L), ("landed_at", _TS),
)

RESPONSES = _struct(
    ("response_id", _L), ("run_id", _L), ("request_key", _S), ("fetched_at", _TS),
    ("status", _I), ("body", _S), ("error", _S),
)

WATCHED_CHANNELS = _struct(
    ("channel_id", _S), ("label", _S), ("added_at", _TS), ("max_results", _I),
    ("active", _B), ("note", _S),
)

REQUEST_ATTEMPTS = _struct(
    ("attempt_id", _L), ("kind", _S), ("request_key", _S), ("attempt_no", T.IntegerType()), ("sent_at", _TS),
    ("status", T.IntegerType()), ("quota_units", T.IntegerType()),
)

TABLES = {
    "video_polls": VIDEO_POLLS,
    "channel_polls": CHANNEL_POLLS,
    "listing_responses": RESPONSES,
    "detail_responses": RESPONSES,
    "watched_channels": WATCHED_CHANNELS,
    "request_attempts": REQUEST_ATTEMPTS,
}

# Names of the derived video_stats columns, in table order.
VIDEO_STATS_COLUMNS = [
    "fetch_id", "extraction_time", "video_id", "channel_id", "title", "publish_date",
    "view_count", "like_count", "comment_count", "view_change", "like_change",
    "comment_change", "like_rate", "comment_rate", "engagement_rate", "landed_at",
]

CHANNEL_COLUMNS = [f.name for f in CHANNEL_POLLS.fields]

# Snapshot rows parsed from detail payloads.
SNAPSHOT = _struct(
    ("response_id", _L), ("run_id", _L), ("extraction_time", _TS), ("video_id", _S),
    ("channel_id", _S), ("title", _S), ("publish_date", _TS), ("view_count", _L),
    ("like_count", _L), ("comment_count", _L),
)

# Payload schemas: only the fields the jobs read; extra fields are ignored.
# Counters are read as strings so that both "12" and 12 are accepted.
# Listing items stay text, so that an item of another shape does not spoil the listing.
LISTING_BODY = T.StructType([T.StructField("items", T.ArrayType(_S))])

DETAIL_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", _S),
        T.StructField("snippet", T.StructType([
            T.StructField("publishedAt", _S), T.StructField("channelId", _S),
            T.StructField("title", _S)])),
        T.StructField("statistics", T.StructType([
            T.StructField("viewCount", _S), T.StructField("likeCount", _S),
            T.StructField("commentCount", _S)])),
    ]))),
])
