"""Message topics that expose the Kafka record schema, :data:`ENVELOPE`, regardless of backend."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.operators.columns import conform_to_schema
from smeltline.schemas import BIGINT, BINARY, INT, STRING, TIMESTAMP, columns
from smeltline.streaming.runner import stream_folder

ENVELOPE = columns(
    key=BINARY,
    value=BINARY,
    topic=STRING,
    partition=INT,
    offset=BIGINT,
    timestamp=TIMESTAMP,
    timestampType=INT,
)

_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


class Topic(Protocol):
    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages with binary ``key`` and ``value`` columns."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that starts from the earliest message."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a batch DataFrame of all messages currently in the topic."""


@dataclass(frozen=True)
class PlainLogin:
    """SASL/PLAIN credentials, sent over TLS. The password never appears in a ``repr``."""

    username: str
    password: str = field(repr=False)

    def client_options(self) -> dict[str, str]:
        escapes = str.maketrans({"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"})
        jaas_options = " ".join(
            f'{name}="{value.translate(escapes)}"'
            for name, value in (
                ("username", self.username),
                ("password", self.password),
            )
        )
        return {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"{_PLAIN_LOGIN_MODULE} required {jaas_options};",
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options``, such as ``kafka.compression.type``, are passed through to the connector.
    Delivery is at-least-once: retried tasks resend messages, which the silver layer deduplicates.
    """

    servers: str
    name: str
    login: PlainLogin | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_messages_per_task: int = 1_000_000
    max_messages_per_batch: int = 2_000_000_000

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "KafkaTopic | None":
        """Build a topic from ``SMELTLINE_KAFKA_*`` variables; return ``None`` if no servers are set.

        Reads ``SERVERS`` and ``TOPIC``, plus ``USERNAME`` and ``PASSWORD`` for authentication.
        """
        if not (servers := environment.get("SMELTLINE_KAFKA_SERVERS")):
            return None
        username = environment.get("SMELTLINE_KAFKA_USERNAME")
        login = (
            PlainLogin(username, environment["SMELTLINE_KAFKA_PASSWORD"])
            if username
            else None
        )
        return cls(servers, environment["SMELTLINE_KAFKA_TOPIC"], login)

    def write_options(self) -> dict[str, str]:
        return self._connector_options(topic=self.name)

    def read_options(self) -> dict[str, str]:
        # Limit records per task so that a hot partition's backlog is split across tasks.
        return self._connector_options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxRecordsPerPartition=str(self.max_messages_per_task),
        )

    def publish(self, messages_df: DataFrame) -> None:
        writer = messages_df.select("key", "value").write
        writer.save(format="kafka", mode="append", **self.write_options())

    def subscribe(self, spark: SparkSession) -> DataFrame:
        rate_limit = {"maxOffsetsPerTrigger": str(self.max_messages_per_batch)}
        return spark.readStream.load(
            format="kafka", **(rate_limit | self.read_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(format="kafka", **self.read_options())

    def _connector_options(self, **defaults: str) -> dict[str, str]:
        auth_options = self.login.client_options() if self.login else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            **auth_options,
            **defaults,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files, for running jobs without a broker.

    Existing envelope columns are preserved. Partitions and offsets are not assigned.
    """

    folder: str
    name: str = "orders"

    def publish(self, messages_df: DataFrame) -> None:
        defaults = {"topic": F.lit(self.name), "timestamp": F.current_timestamp()}
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in messages_df.columns
        }
        conform_to_schema(messages_df.withColumns(missing), ENVELOPE).write.parquet(
            self.folder, mode="append"
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_folder(spark, self.folder, ENVELOPE)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ENVELOPE).parquet(self.folder)


def from_archive(archive_df: DataFrame) -> DataFrame:
    """Rename a batch or streaming message archive's columns to match :data:`ENVELOPE`."""
    return archive_df.toDF(*ENVELOPE.names)
