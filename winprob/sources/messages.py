"""Live play messages: decoding the topic's bytes and encoding plays for it.

Messages have the Kafka record shape (``key``, ``value``, ``partition``,
``offset``, ``timestamp``). The same functions work on a batch DataFrame of
landed records and on a streaming DataFrame read from the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from winprob.functions.columns import all_present, is_json_object, parse_json
from winprob.operators.ranking import rank_rows
from winprob.schemas import (FEATURE_INPUT_TYPES, FEATURE_INPUTS, MESSAGE_PARSE_SCHEMA,
                             MESSAGE_SCHEMA)

DEFAULT_TOPIC = "live_plays"


def read_play_stream(spark: SparkSession, path: str | None = None,
                     kafka_servers: str | None = None, topic: str = DEFAULT_TOPIC,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the play topic from the earliest offset, tolerating data loss.

    With ``kafka_servers`` the topic is read from Kafka; otherwise ``path`` is
    a folder, or a pattern, of landed records in the same shape, read as a
    file stream.
    """
    if kafka_servers:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", kafka_servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .option("failOnDataLoss", "false")
                .load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _parsed(messages: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    return messages.withColumn("_msg", parse_json(text, MESSAGE_PARSE_SCHEMA)).withColumn(
        "_json", F.from_json(text, ", ".join(f"{c} variant" for c in FEATURE_INPUTS)))


def _play_field(c: str) -> Column:
    """A field of the parsed message, null if text stands for a number or the reverse.

    The typed parser reads 123 as the text "123" and "NaN" as a number, so the
    kind of the JSON value itself decides. Of a repeated name the last counts.
    """
    is_text = F.schema_of_variant(F.col(f"_json.{c}")) == "STRING"
    wanted = is_text if FEATURE_INPUT_TYPES[c] == StringType() else ~is_text
    return F.when(wanted | F.col("_json").isNull(), F.col(f"_msg.{c}")).alias(c)


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bytes to ``kafka_key`` and the 14 typed play fields.

    A field that is absent, null or of the wrong kind (``87.0`` or ``"2"``
    for an integer) is null; extra fields are ignored; names are
    case-sensitive. A null, empty or unreadable value gives all-null fields
    and the record is kept. ``keep`` adds record columns (e.g. ``value``).
    """
    return _parsed(messages).select(
        "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("kafka_key"),
        *[_play_field(c) for c in FEATURE_INPUTS],
        *(keep or []))


def decodable() -> Column:
    """Whether a record's value is a JSON object (for a frame with ``_msg``)."""
    return is_json_object("_msg", F.col("value").cast("string"))


def decode_with_status(messages: DataFrame) -> DataFrame:
    """Decoded records plus ``decodable``: whether the value is a JSON object."""
    parsed = _parsed(messages)
    return parsed.select(
        "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("kafka_key"),
        *[_play_field(c) for c in FEATURE_INPUTS],
        decodable().alias("decodable"))


def _wire_value(c: str) -> Column:
    t = FEATURE_INPUT_TYPES[c]
    return F.col(c).cast(t).alias(c)


def encode_messages(plays: DataFrame, rank_order: bool = True) -> DataFrame:
    """Complete plays to keyed JSON messages with their replay position ``seq``.

    Plays whose 14 fields are all present (not NaN) become one message each;
    repeated rows give repeated messages. ``key`` is the game id, ``value`` a
    JSON object of exactly the 14 fields (integers as integers). ``seq`` = 1 +
    the number of messages earlier in (game_id, play_id) order; the ranking
    is split by game and play-id range so a long game is ranked by many tasks.
    """
    complete = plays.filter(all_present(FEATURE_INPUTS)).select(
        *[_wire_value(c) for c in FEATURE_INPUTS])
    encoded = complete.select(
        "game_id", "play_id",
        F.encode(F.col("game_id"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*FEATURE_INPUTS)), "UTF-8").alias("value"))
    if not rank_order:
        return encoded.select("key", "value")
    ranked = rank_rows(
        encoded, ["game_id", "play_id"],
        {"_game_part": F.struct("game_id", F.floor(F.col("play_id") / 4096).alias("b")),
         "_game": F.col("game_id"),
         "_week": F.substring("game_id", 1, 7),
         "_season": F.substring("game_id", 1, 4)},
        out="seq")
    return ranked.select("key", "value", "seq")


def publish_messages(messages: DataFrame, path: str | None = None,
                     kafka_servers: str | None = None, topic: str = DEFAULT_TOPIC,
                     partitions: int | None = None) -> None:
    """Send messages to the topic, or land them in a folder in replay order.

    In a folder, files are range-partitioned on ``seq`` and sorted within,
    so reading files in name order replays every game in order while one
    long game still spreads over several files. The folder must be new.
    """
    if kafka_servers:
        if "seq" in messages.columns:  # a game's messages go out in replay order
            messages = messages.repartition("key").sortWithinPartitions("seq")
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
        return
    n = partitions or messages.sparkSession.sparkContext.defaultParallelism
    (messages.repartitionByRange(n, "seq").sortWithinPartitions("seq")
     .write.mode("errorifexists").parquet(path))

