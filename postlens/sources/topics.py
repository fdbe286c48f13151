"""Message topics: Kafka, or a folder of parquet files in Kafka's layout.

Both kinds offer the same four calls (batch read, stream read, batch
write, append of stream micro-batches), so every job runs unchanged
against a broker or against landed files. Spark's Kafka connector must be
on the classpath for :class:`KafkaTopic`; :class:`FolderTopic` needs
nothing beyond Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas

RECORD_COLUMNS = [f.name for f in schemas.RECORD.fields]


# Rows of one task and write, as ``monotonically_increasing_id`` counts them.
TASK_ROWS = 1 << 33


def _as_records(df: DataFrame, topic: str | None, partition: int, base_offset: int) -> DataFrame:
    """Fill the broker columns a producer does not set itself.

    Each task is a partition of its own and numbers its rows from
    ``base_offset``, so no two rows of a write share a record key.
    """
    offset = F.monotonically_increasing_id() % TASK_ROWS + F.lit(base_offset)
    cols = set(df.columns)
    return df.select(
        (F.col("key") if "key" in cols else F.lit(None)).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        (F.lit(topic) if topic is not None else F.col("topic")).cast("string").alias("topic"),
        (F.col("partition") if "partition" in cols else F.spark_partition_id() + F.lit(partition)).cast("int").alias("partition"),
        (F.col("offset") if "offset" in cols else offset).cast("bigint").alias("offset"),
        (F.col("timestamp") if "timestamp" in cols else F.current_timestamp()).alias("timestamp"),
        (F.col("timestampType") if "timestampType" in cols else F.lit(0)).cast("int").alias("timestampType"),
    )


def _written(spark: SparkSession, folder: str) -> bool:
    """Whether a write to a folder came to its end, which Spark marks by a file."""
    try:
        spark.read.text(f"{folder}/_SUCCESS")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


@dataclass
class FolderTopic:
    """A topic log kept as parquet files in the broker record layout.

    Records are appended as new files; readers see every file, and a stream
    reader picks up new files as they land (``max_files_per_trigger``
    bounds the intake of one trigger). Rows written without an ``offset``
    column get offsets above all earlier ones, unique in their partition.
    """

    path: str
    max_files_per_trigger: int | None = None

    def write(self, records: DataFrame, topic: str | None = None, partition: int = 0, mode: str = "append") -> None:
        """Append records. One writer at a time: offsets go on from the highest one there."""
        base = 0 if "offset" in records.columns else self._next_offset(records.sparkSession)
        _as_records(records, topic, partition, base).write.mode(mode).parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        try:
            last = self.read(spark).agg(F.max("offset")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return 0 if last is None else last + 1

    def write_batch(self, records: DataFrame, batch_id: int, topic: str | None = None, partition: int = 0) -> bool:
        """Idempotent append of one stream micro-batch: a replay of a batch id
        replaces what an unfinished write left. A finished one stays as it is,
        for a query that reads this topic may be reading those files. Returns
        whether the records were written now."""
        folder = f"{self.path.rstrip('/')}/batch_id={batch_id}"
        if _written(records.sparkSession, folder):
            return False
        _as_records(records, topic, partition, batch_id * TASK_ROWS).write.mode("overwrite").parquet(folder)
        return True

    def create(self, spark: SparkSession) -> FolderTopic:
        """Make the folder, without records, so that a stream can read it before the first write."""
        self.write_batch(spark.createDataFrame([], schemas.RECORD), -1)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.RECORD).parquet(self.path).select(*RECORD_COLUMNS)

    def write_stream(self, records: DataFrame, checkpoint: str, topic: str | None = None, partition: int = 0,
                     trigger: dict | None = None):
        """Append a record stream continuously, each micro-batch once (see
        ``write_batch``). Producer rows need no ``offset`` column."""

        def append(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(batch, batch_id, topic, partition)

        writer = records.writeStream.foreachBatch(append).outputMode("append").option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.RECORD)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.path).select(*RECORD_COLUMNS)


@dataclass
class KafkaTopic:
    """Topics on a Kafka cluster, through Spark's Kafka connector.

    A stream starts from the latest offsets on its first run and from its
    checkpoint afterwards, and continues past lost offsets instead of
    failing; ``max_offsets_per_trigger`` bounds the intake of one trigger.
    """

    bootstrap_servers: str
    topics: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    max_offsets_per_trigger: int | None = None
    options: dict = field(default_factory=dict)
    keep_partitions: bool = False

    def _sent(self, records: DataFrame) -> DataFrame:
        """The columns that go to the broker. It deals records over its own
        partitions unless ``keep_partitions`` asks for the given ones."""
        names = ("key", "value", "topic", "partition") if self.keep_partitions else ("key", "value", "topic")
        return records.select(*[c for c in names if c in records.columns])

    def _options(self) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topics,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        opts.update(self.options)
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        opts = self._options()
        opts.setdefault("startingOffsets", "earliest")
        return spark.read.format("kafka").options(**opts).load()

    def read_stream(self, spark: SparkSession) -> DataFrame:
        opts = self._options()
        opts.setdefault("startingOffsets", self.starting_offsets)
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()

    def write(self, records: DataFrame, topic: str | None = None, **_: object) -> None:
        writer = self._sent(records).write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        if topic is not None:
            writer = writer.option("topic", topic)
        writer.save()

    def write_stream(self, records: DataFrame, checkpoint: str, topic: str | None = None, trigger: dict | None = None,
                     **_: object):
        """Append a record stream to the topic continuously (``key``, ``value``
        and optional ``topic`` columns)."""
        writer = (
            self._sent(records).writeStream.format("kafka").outputMode("append")
            .option("kafka.bootstrap.servers", self.bootstrap_servers).option("checkpointLocation", checkpoint)
        )
        if topic is not None:
            writer = writer.option("topic", topic)
        return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()

    def write_batch(self, records: DataFrame, batch_id: int, topic: str | None = None, **_: object) -> None:
        """Publish one stream micro-batch (at-least-once: a replayed batch
        is sent again and readers de-duplicate on content)."""
        self.write(records, topic)


def landed_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """The landed table ``<name>.parquet`` read as a stream, be it one file or
    a folder of files; new files in the folder are picked up as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream source takes a folder or a pattern, so the name is given as a
    # pattern that only it matches.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
