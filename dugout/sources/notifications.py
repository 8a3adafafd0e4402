"""Object-created notifications of the landing bucket.

Each message body is JSON with a ``Records`` array; every record is one
landed object. A message that is delivered again repeats the whole row, so
messages are de-duplicated by id. Keys arrive URL-encoded and are decoded
(``+`` is a space, ``%XX`` a UTF-8 byte).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS_SCHEMA = (
    "struct<Records: array<struct<eventTime: string, eventName: string, "
    "s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint>>>>>"
)

OBJECT_EVENT_COLUMNS = ["message_id", "record_index", "sent_at", "event_time", "bucket", "key",
                        "file_name", "size"]


def utc_ntz(text_col) -> F.Column:
    """An ISO-8601 instant (``Z`` or an offset) as a UTC TIMESTAMP_NTZ."""
    instant = text_col.try_cast("timestamp")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


def read_object_events(events: DataFrame) -> DataFrame:
    """One row per (message, record) with bucket, decoded key, file name and size."""
    msgs = events.select("message_id", "sent_at", "body").dropDuplicates(["message_id"])
    # JSON parsers stop at the end of the first value; as a list's only element the body must end there too.
    alone = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    parsed = msgs.select("message_id", "sent_at",
                         F.when(alone.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull(),
                                F.from_json("body", RECORDS_SCHEMA).getField("Records")).alias("records"))
    rec = parsed.select("message_id", "sent_at", F.posexplode("records").alias("record_index", "r"))
    key = F.try_url_decode(F.col("r.s3.object.key"))
    return rec.select(
        "message_id",
        F.col("record_index").cast("int").alias("record_index"),
        "sent_at",
        utc_ntz(F.col("r.eventTime")).alias("event_time"),
        F.col("r.s3.bucket.name").alias("bucket"),
        key.alias("key"),
        F.substring_index(key, "/", -1).alias("file_name"),
        F.col("r.s3.object.size").cast("bigint").alias("size"),
    )
