"""Message topics and JSON exports.

A topic is either a Kafka topic (when the Kafka connector is on the classpath) or a folder topic:
Parquet files of ``msg_id, landed_at, value`` like a landed Kafka topic, one ``publish=<name>``
subfolder per write. Ingestion streams read either kind (``streaming.sources.topic_stream``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerlens.schemas import TOPIC
from tickerlens.sources.line_folders import write_lines
from tickerlens.sources.messages import encode_posts, encode_quotes
from tickerlens.sources.tables import read_if_present


def publish(messages: DataFrame, topic: str, kafka_servers: str | None = None, name: str | None = None) -> str | None:
    """Append each row's ``value`` as one unkeyed UTF-8 message; returns the folder written.

    In a folder topic every message gets the write's arrival time and a message id that is unique
    across writes (a 64-bit hash of the write's name and the row's position). A ``name`` makes the
    write idempotent: once it is complete, writing the same name again does nothing, as new files would
    reach the topic's readers a second time. A write that was cut short is replaced.
    """
    values = messages.select("value")
    if kafka_servers:
        values.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
        return None
    write_name = name or uuid.uuid4().hex[:16]
    folder = f"{topic.rstrip('/')}/publish={write_name}"
    if name and read_if_present(values.sparkSession, f"{folder}/_SUCCESS", TOPIC) is not None:
        return folder
    stamped = values.select(F.xxhash64(F.lit(write_name), F.monotonically_increasing_id()).alias("msg_id"),
                            F.current_timestamp().alias("landed_at"), "value")
    stamped.write.mode("overwrite" if name else "errorifexists").parquet(folder)
    return folder


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """All messages of a folder topic (or of one write to it), as ``value`` strings."""
    return spark.read.parquet(topic).select("value")


def export_json(posts: DataFrame, path: str) -> DataFrame:
    """Write posts as JSON Lines, one folder per author, and return ``(user_id, records)`` per folder.

    Posts whose author id is NULL or empty share a folder.
    Each input row becomes one line, so the per-folder line counts are counted from the input (one
    pruned column) instead of listing and re-reading everything that was written.
    """
    known = F.when(F.col("user_id") != "", F.col("user_id"))
    write_lines(encode_posts(posts, keep=[known.alias("author")]), "author", path)
    return posts.groupBy(known.alias("user_id")).agg(F.count(F.lit(1)).alias("records"))


def export_quotes_json(quotes: DataFrame, path: str) -> DataFrame:
    """Write daily bars as JSON Lines, one folder per ticker, and return ``(ticker, records)`` per folder.

    Tickers are compared as they are, case included; those that are NULL or empty share a folder.
    """
    known = F.when(F.col("ticker") != "", F.col("ticker"))
    write_lines(encode_quotes(quotes, keep=[known.alias("symbol")]), "symbol", path)
    return quotes.groupBy(known.alias("ticker")).agg(F.count(F.lit(1)).alias("records"))
