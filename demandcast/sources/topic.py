"""Pickup events on a message topic: encoding, decoding and transport.

An event is a UTF-8 JSON object with ``pickup_datetime`` (zone-less
``yyyy-MM-ddTHH:mm:ss``, optionally ``.000``), ``pickup_latitude`` and
``pickup_longitude``.  Messages are kept in the layout of a topic read:
``msg_key, msg_value, topic, topic_partition, msg_offset, broker_time,
broker_time_type``.  The transport is Kafka when brokers are given, and
otherwise a folder of Parquet message files, one sub-folder per publishing
slice, which a file stream source replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.functions.calendar import parse_event_time
from demandcast.sources.tables import is_single_file

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("broker_time_type", T.IntegerType()),
])

# The columns of a read from a Kafka topic.
RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
                 "timestampType int")

# What is read of a message body and of the mark behind it. Other fields are skipped, repeated ones included.
_BODY_SCHEMA = "array<struct<pickup_datetime variant, pickup_latitude variant, pickup_longitude variant, end string>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def value_text(value: Column | str = "msg_value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def decode(messages: DataFrame, value: Column | str = "msg_value", keep: tuple = ()) -> DataFrame:
    """Decode message bodies; each body is parsed once.

    Adds to the ``keep`` columns: ``value_text`` (the body as text), ``good``
    (valid UTF-8, one complete JSON object, and a text time of the event shape),
    ``pickup_datetime`` (``timestamp_ntz``, null unless good), both coordinates
    (the JSON numbers when the body is an object) and ``reason`` ('not_json',
    'no_time', or null for a good message).
    """
    # The body is read as the first item of a list. A second item with the body's own checksum
    # shows that nothing else followed the object; no body can hold its own.
    staged = messages.select(*keep, value_text(value).alias("value_text")).withColumn("_end", F.sha2("value_text", 256))
    whole = F.concat(F.lit("["), F.when(F.is_valid_utf8("value_text"), F.col("value_text")),
                     F.lit(',{"end":"'), "_end", F.lit('"}]'))
    # The explode keeps the optimizer from repeating the parse in every expression and filter.
    parsed = staged.select("*", F.explode(F.array(F.from_json(whole, _BODY_SCHEMA, _STRICT_JSON))).alias("_items"))
    body, after = F.get("_items", F.lit(0)), F.get("_items", F.lit(1))

    def typed(name: str, kinds: str, to: str) -> Column:
        return F.when(F.schema_of_variant(body[name]).rlike(f"^({kinds})"), F.try_variant_get(body[name], "$", to))

    number = lambda name: typed(name, "BIGINT|DECIMAL|DOUBLE|FLOAT", "double")
    is_obj = body.isNotNull() & F.coalesce(after["end"] == F.col("_end"), F.lit(False))
    flagged = parsed.select("*", F.coalesce(is_obj, F.lit(False)).alias("_is_obj"),
                            parse_event_time(typed("pickup_datetime", "STRING", "string")).alias("_time"))
    good = F.col("_is_obj") & F.col("_time").isNotNull()
    return flagged.select(
        *keep, "value_text", good.alias("good"),
        F.when(good, F.col("_time")).alias("pickup_datetime"),
        F.when(F.col("_is_obj"), number("pickup_latitude")).alias("pickup_latitude"),
        F.when(F.col("_is_obj"), number("pickup_longitude")).alias("pickup_longitude"),
        F.when(~F.col("_is_obj"), "not_json").when(~good, "no_time").alias("reason"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One typed row per message, bad ones kept with nulls and good = false."""
    return decode(messages, keep=("topic_partition", "msg_offset")).select(
        "topic_partition", "msg_offset", "good", "pickup_datetime", "pickup_latitude", "pickup_longitude")


def event_json(ts: str = "pickup_datetime", lat: str = "pickup_latitude",
               lon: str = "pickup_longitude") -> Column:
    """JSON text of an event: whole-second ISO time and the two coordinates as numbers."""
    return F.to_json(F.struct(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss").alias("pickup_datetime"),
        F.col(lat).alias("pickup_latitude"),
        F.col(lon).alias("pickup_longitude")))


def encode_events(trips: DataFrame) -> DataFrame:
    """trip_id and event_json for each trip row."""
    return trips.select("trip_id", event_json().alias("event_json"))


# --- transport -----------------------------------------------------------------

def kafka_options(brokers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": brokers, "subscribe": topic,
            "startingOffsets": "earliest"}


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename a Kafka source's columns to the message layout."""
    return df.select(F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), "topic",
                     F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("broker_time"),
                     F.col("timestampType").alias("broker_time_type"))


def read_message_stream(spark: SparkSession, path: str | None = None, *, brokers: str | None = None,
                        topic: str | None = None, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of messages from Kafka or from message files.

    With ``brokers`` the topic is read from its earliest offsets.  Otherwise
    ``path`` is a folder that message files are appended to: Parquet files in
    the message layout, or (``fmt="text"``) text files with one message value
    per line, as the publishing job writes them.  A single Parquet file holding
    a topic's messages is streamed from its folder with a file-name filter,
    since the file source watches folders.
    """
    if brokers:
        reader = spark.readStream.format("kafka")
        for k, v in kafka_options(brokers, topic).items():
            reader = reader.option(k, v)
        return from_kafka_columns(reader.load())
    if fmt == "text":
        lines = spark.readStream.option("recursiveFileLookup", "true").text(path)
        return text_messages(lines, topic or "")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_single_file(spark, path, MESSAGE_SCHEMA):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    else:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path).select(*[f.name for f in MESSAGE_SCHEMA.fields])


def text_messages(lines: DataFrame, topic: str = "") -> DataFrame:
    """Message rows of text lines (one message value per line) in the message layout."""
    return lines.select(F.lit(None).cast("binary").alias("msg_key"),
                        F.encode("value", "UTF-8").alias("msg_value"), F.lit(topic).alias("topic"),
                        F.lit(0).alias("topic_partition"), F.lit(None).cast("bigint").alias("msg_offset"),
                        F.lit(None).cast("timestamp").alias("broker_time"),
                        F.lit(None).cast("int").alias("broker_time_type"))


def append_messages(messages: DataFrame, folder: str) -> None:
    """Append a batch of messages to a file topic folder as new Parquet files."""
    messages.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields]) \
        .write.mode("append").parquet(folder)


def store_records(trips: DataFrame, folder: str, topic: str) -> None:
    """Write one unkeyed event per trip as stored topic records, in ascending pickup time.

    Each topic partition holds a span of pickup times, and offsets within it ascend.
    """
    ordered = (trips.select("pickup_datetime", F.encode(event_json(), "UTF-8").alias("value"))
               .repartitionByRange("pickup_datetime").sortWithinPartitions("pickup_datetime"))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"),
                   F.spark_partition_id().alias("partition"), row.alias("offset"),
                   F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")) \
        .write.mode("errorifexists").parquet(folder)


def read_record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of a folder of stored topic records, as a stream."""
    return from_kafka_columns(spark.readStream.schema(RECORD_SCHEMA).parquet(folder))


def publish_to_kafka(values: DataFrame, brokers: str, topic: str) -> None:
    """Write ``value`` (and a null ``key``) rows to a Kafka topic."""
    (values.select(F.lit(None).cast("binary").alias("key"), F.col("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", brokers)
     .option("topic", topic).save())
