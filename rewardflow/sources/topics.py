"""Readers of keyed topic records, from Kafka or from stored Parquet envelopes.

A topic source yields the envelope ``key binary, value binary, topic string,
partition int, offset bigint, timestamp timestamp, timestamp_type int``. The same
reader serves batch backfills (``streaming=False``) and streams.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.schemas import ENVELOPE_SCHEMA, EXPENSES_TOPIC

# Settings of a stream-processing application rather than of a Kafka client:
# Spark keeps its own state and offsets, so these are dropped from client options.
APPLICATION_ONLY_SETTINGS = ("kafka.application.id", "kafka.replication.factor")


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings of a Kafka topic.

    ``options`` holds consumer and producer settings with Spark's ``kafka.``
    prefix, e.g. ``{"kafka.bootstrap.servers": "host:9092",
    "kafka.security.protocol": "SASL_SSL", "kafka.sasl.mechanism": "PLAIN",
    "kafka.sasl.jaas.config": "..."}``. Settings without the prefix are
    refused; application settings (an application id, the replication factor of
    internal topics) have no Spark counterpart and are left out.
    """

    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def read_options(self, starting_offsets: str = "earliest") -> dict[str, str]:
        """Options for ``spark.read``/``readStream`` with ``format("kafka")``.

        Reading starts from the earliest offsets, as a new consumer group of the
        balance jobs does; a Spark stream would otherwise start at the end.
        """
        bad = [k for k in self.options if not k.startswith("kafka.")]
        if bad:
            raise ValueError(f"Kafka client settings need the 'kafka.' prefix: {bad}")
        opts = self._client_options()
        opts["subscribe"] = self.topic
        opts["startingOffsets"] = starting_offsets
        opts.setdefault("failOnDataLoss", "true")
        return opts

    def write_options(self) -> dict[str, str]:
        """Options for ``write``/``writeStream`` with ``format("kafka")``."""
        opts = self._client_options()
        opts["topic"] = self.topic
        return opts

    def _client_options(self) -> dict[str, str]:
        return {
            k: v
            for k, v in self.options.items()
            if k.startswith("kafka.") and k not in APPLICATION_ONLY_SETTINGS
        }


def stream_location(path: str) -> str:
    """A path that a file stream can watch.

    A table ``<name>.parquet`` may be one file or a folder of part files. A stream source
    takes no single file, but it takes a pattern, and this one matches that name only.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]" if p.endswith(".parquet") else p


def read_topic(
    spark: SparkSession,
    source: str | KafkaTopic,
    *,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read topic records as an envelope DataFrame.

    ``source`` is a :class:`KafkaTopic` or the path of stored envelopes in
    Parquet (a directory, or one ``.parquet`` file). With ``streaming=True`` the
    result is a streaming DataFrame; bound the size of each micro-batch with
    ``max_files_per_trigger`` (files) or ``max_offsets_per_trigger`` (Kafka).
    """
    if isinstance(source, KafkaTopic):
        opts = source.read_options()
        if streaming and max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**opts).load()
        return df.select(
            "key", "value", "topic", "partition", "offset", "timestamp",
            F.col("timestampType").alias("timestamp_type"),
        )
    if streaming:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(stream_location(source))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(source)


def read_expenses(
    spark: SparkSession,
    source: str | KafkaTopic,
    *,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read the ``expenses`` topic: keyed JSON transaction records."""
    if isinstance(source, KafkaTopic) and source.topic != EXPENSES_TOPIC:
        raise ValueError(f"expected the {EXPENSES_TOPIC!r} topic, got {source.topic!r}")
    return read_topic(
        spark,
        source,
        streaming=streaming,
        max_files_per_trigger=max_files_per_trigger,
        max_offsets_per_trigger=max_offsets_per_trigger,
    )
