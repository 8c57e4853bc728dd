"""Explicit schemas for every shape an alert takes; nothing is inferred."""

from pyspark.sql import types as T

# One element of a feed payload's ``alerts`` array, as the feed sends it.
FEED_ALERT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("reportDescription", T.StringType()),
    T.StructField("location", T.StructType([
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ])),
    T.StructField("reportBy", T.StringType()),
    T.StructField("pubMillis", T.DoubleType()),  # a whole number, which may be written as 5.0 or 5e0
])

# A landed feed response body.
FEED_BODY = T.StructType([
    T.StructField("body_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("point_id", T.IntegerType()),
    T.StructField("landed_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LOCATION = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# The normalised alert nested under ``data`` in a store document.
DOC_DATA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("commune", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("streetName", T.StringType()),
    T.StructField("alertType", T.StringType()),
    T.StructField("alertSubtype", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location", LOCATION),
    T.StructField("idEvent", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("user", T.StringType()),
])

# Where a stored document came from: a feed body element or a seed file record.
ORIGIN = T.StructType([
    T.StructField("body_id", T.LongType()),
    T.StructField("alert_pos", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

# A document of the append-only event store. ``load_id`` and ``event_date`` are the
# directory partitions of the store; ``origin`` is set on documents this package writes.
STORE_DOC = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("data", DOC_DATA),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("origin", ORIGIN),
])

# The twelve positional text columns of a flat event, in file order.
FLAT_COLUMNS = [
    "id", "type", "subtype", "commune", "city", "country", "street_name",
    "description", "latitude", "longitude", "user", "timestamp",
]
FLAT = T.StructType([T.StructField(c, T.StringType()) for c in FLAT_COLUMNS])

# Header of seed and export CSV files, in the same order as FLAT_COLUMNS.
CSV_HEADER = [
    "ID", "TYPE", "SUB_TYPE", "COMMUNE", "CITY", "COUNTRY", "STREET_NAME",
    "DESCRIPTION", "LATITUDE", "LONGITUDE", "USER", "TIMESTAMP",
]

# Columns a flat event must carry (not null, not empty, not ``undefined``).
REQUIRED_FLAT = ["id", "type", "commune", "country", "timestamp"]

SEARCH_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_ts", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("alertType", T.StringType()),
    T.StructField("streetName", T.StringType()),
    T.StructField("commune", T.StringType()),
    T.StructField("other_params", T.ArrayType(T.StringType())),
])
