"""Read Kafka topics as text streams."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A record's position in its topic. This orders a series only if all its records are in one partition.
KEYED_ORDER = ("partition_no", "log_offset")


@dataclass(frozen=True)
class KafkaTopic:
    """A streaming source for a Kafka topic. Reading requires the ``spark-sql-kafka`` package.

    Attributes:
        brokers: Bootstrap servers as comma-separated ``host:port`` pairs.
        topic: Topic name.
        start: Starting offsets for a new job: ``latest``, ``earliest`` or offsets as JSON. A restarted
            job resumes from its checkpoint.
        max_records_per_batch: Maximum micro-batch size while the job catches up on a backlog.
        consumer: Additional Kafka consumer properties, such as ``group.id`` or ``security.protocol``.
    """

    brokers: str
    topic: str
    start: str = "latest"
    max_records_per_batch: int | None = None
    consumer: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            f"kafka.{name.removeprefix('kafka.')}": value
            for name, value in self.consumer.items()
        }
        options |= {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
        }
        if self.max_records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic with the ``topic_messages`` schema. Large Kafka partitions are split across tasks."""
        min_partitions = spark.sparkContext.defaultParallelism
        kafka_df = spark.readStream.load(
            format="kafka", minPartitions=min_partitions, **self.options()
        )
        return topic_messages(kafka_records(kafka_df), self.topic)


def kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the ``broker_records`` schema."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("record_ts"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def topic_messages(records: DataFrame, topic: str) -> DataFrame:
    """Decode a topic's records to a UTF-8 ``message`` with partition, offset and time. Invalid bytes become U+FFFD."""
    message = F.make_valid_utf8(F.col("record_value").cast("string")).alias("message")
    return records.filter(F.col("topic") == topic).select(
        "partition_no", "log_offset", "record_ts", message
    )
