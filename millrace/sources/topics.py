"""Topics of keyed messages, backed by a Kafka broker or a directory of Parquet files.

Both backends use the ``schemas.MESSAGES`` schema, so every job can run on either.
"""

import hashlib
import posixpath
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.schemas import MESSAGES
from millrace.sources import files

START_POSITIONS = ("earliest", "latest")

_BROKER_CONFIG_PREFIX = "spark.millrace.broker"
_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"

# A hot key's messages all go to one Kafka partition, so split reads into chunks of this size.
_MESSAGES_PER_TASK = 1_000_000

# Source file path without the URI scheme, which streaming and batch reads format differently.
_FILE_PATH_EXPR = "regexp_replace(_metadata.file_path, '^[^/]*/+', '')"

# ``monotonically_increasing_id`` stores the per-partition row index in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class Broker:
    """Address and credentials of a Kafka cluster that is secured with SASL/PLAIN over TLS."""

    servers: str
    username: str
    password: str = field(repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Broker | None":
        """Read ``spark.millrace.broker.{servers,username,password}``; None if no servers are set."""
        settings = {
            name: spark.conf.get(f"{_BROKER_CONFIG_PREFIX}.{name}", None)
            for name in ("servers", "username", "password")
        }
        if not settings["servers"]:
            return None
        if missing := [
            f"{_BROKER_CONFIG_PREFIX}.{name}"
            for name, value in settings.items()
            if not value
        ]:
            raise ValueError(f"missing broker settings: {', '.join(missing)}")
        return cls(**settings)

    def options(self) -> dict[str, str]:
        """Return the connection options for Spark's Kafka connector."""
        credentials = (
            f"username={_quote(self.username)} password={_quote(self.password)}"
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"{_LOGIN_MODULE} required {credentials};",
            "kafka.ssl.endpoint.identification.algorithm": "https",
        }


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``start`` applies only to a new consumer; an existing checkpoint overrides it. ``batch_size``
    is the maximum number of messages per micro-batch.
    """

    broker: Broker
    name: str
    start: str = "latest"
    batch_size: int | None = None

    def __post_init__(self) -> None:
        _validate_start_position(self.start)

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options. Expired offsets do not fail the query."""
        options = {
            "subscribe": self.name,
            "startingOffsets": self.start,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        if self.batch_size:
            options["maxOffsetsPerTrigger"] = str(self.batch_size)
        return self.broker.options() | options

    def subscribe(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Return the messages as a stream. The connector checkpoints its own starting offsets."""
        return from_kafka(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Write ``msg_key`` and ``msg_value`` to Kafka with at-least-once delivery."""
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.format("kafka").options(
            topic=self.name, **self.broker.options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory, for replays and backfills.

    ``batch_size`` limits files per micro-batch. Starting at ``latest`` skips only the files present
    on the consumer's first start. All other files are consumed, regardless of age or offsets.
    """

    path: str
    start: str = "earliest"
    batch_size: int | None = None

    def __post_init__(self) -> None:
        _validate_start_position(self.start)

    def subscribe(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Return the messages as a stream, saving the initial position in ``checkpoint_dir``."""
        reader = spark.readStream.schema(MESSAGES)
        reader = reader.options(maxFileAge="36500d", recursiveFileLookup=True)
        if self.batch_size:
            reader = reader.option("maxFilesPerTrigger", self.batch_size)
        messages = reader.parquet(self._source_path(spark))
        position_path = f"{checkpoint_dir}/start-{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        manifest_name = files.load_or_create_json(
            spark, position_path, lambda: self._save_skipped(spark, checkpoint_dir)
        )
        if manifest_name is None:
            return messages
        skipped_files = spark.read.schema("skipped string").parquet(
            f"{checkpoint_dir}/{manifest_name}"
        )
        messages_with_path = messages.selectExpr("*", f"{_FILE_PATH_EXPR} AS file")
        return messages_with_path.join(
            skipped_files, F.expr("file = skipped"), "left_anti"
        ).drop("file")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch."""
        return spark.read.schema(MESSAGES).parquet(self.path, recursiveFileLookup=True)

    def publish(self, messages: DataFrame) -> None:
        """Append ``msg_key`` and ``msg_value``; each task writes to a new topic partition."""
        first_partition = self._unused_partition(messages.sparkSession)
        messages.select(
            "msg_key",
            "msg_value",
            F.lit(posixpath.basename(self.path)).alias("topic"),
            (F.spark_partition_id().cast("long") + first_partition).alias(
                "msg_partition"
            ),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_INDEX_MASK)
            .alias("msg_offset"),
            F.current_timestamp().alias("msg_timestamp"),
            F.lit(0).alias("timestamp_type"),
        ).write.mode("append").parquet(self.path)

    def _source_path(self, spark: SparkSession) -> str:
        """Use a glob only for a single file, which requires one; globs bypass a sink's metadata log."""
        if not files.is_file(spark, self.path):
            return self.path
        parent, name = posixpath.split(self.path)
        return posixpath.join(parent, f"{{{name}}}")

    def _save_skipped(self, spark: SparkSession, checkpoint_dir: str) -> str | None:
        """Write a manifest of files to skip under ``checkpoint_dir`` and return its name."""
        if self.start == "earliest":
            return None
        manifest_name = f"skipped-{uuid.uuid4().hex}"
        existing_files = (
            self.read(spark).selectExpr(f"{_FILE_PATH_EXPR} AS skipped").distinct()
        )
        existing_files.write.parquet(f"{checkpoint_dir}/{manifest_name}")
        return manifest_name

    def _unused_partition(self, spark: SparkSession) -> int:
        if not files.exists(spark, self.path):
            return 0
        return (
            self.read(spark)
            .selectExpr("coalesce(max(msg_partition) + 1, 0)")
            .first()[0]
        )


Topic = BrokerTopic | FolderTopic


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match ``schemas.MESSAGES``."""
    return records.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "topic",
        "CAST(partition AS BIGINT) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_timestamp",
        "timestampType AS timestamp_type",
    )


def get_configured_topic(
    spark: SparkSession, feed: str, start: str = "latest"
) -> BrokerTopic | None:
    """Return the topic named by ``spark.millrace.broker.topic.FEED``, or None if no broker is set."""
    broker = Broker.from_session(spark)
    if broker is None:
        return None
    return BrokerTopic(
        broker, spark.conf.get(f"{_BROKER_CONFIG_PREFIX}.topic.{feed}", feed), start
    )


def _validate_start_position(start: str) -> None:
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
