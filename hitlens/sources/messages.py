"""Message-topic adapters: read the event stream from, or publish to, a topic.

These use Spark's Kafka source and sink, which need the
``spark-sql-kafka`` connector on the classpath.  The jobs only need the
``key``/``value`` (and ``partition``/``offset``/``timestamp``) columns, so a
folder of message files read with :func:`hitlens.sources.tables.stream_table`
is a drop-in replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOPIC = "access-logs"


def read_topic(spark: SparkSession, bootstrap: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "earliest", min_partitions: int | None = None) -> DataFrame:
    """Streaming frame of the topic from ``starting_offsets``.

    ``min_partitions`` splits large offset ranges over more tasks than the
    topic has partitions, so decoding is not limited to one task per
    topic partition.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def publish(messages: DataFrame, bootstrap: str, checkpoint: str, topic: str = DEFAULT_TOPIC):
    """Start publishing a streaming frame of ``key, value`` text columns to the topic."""
    out = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    return (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
