"""A table that a stream keeps by writing only the rows that changed.

Each trigger writes one block: the new values of the keys it touched. The
table is the newest value of every key. To keep the number of blocks small,
every ``FAN`` blocks of a level are merged into one of the next level, so a
table of n triggers is read from about ``FAN * log(n)`` blocks and a row is
rewritten at most ``LEVELS`` times. Blocks are named after their triggers: a
trigger that is run again replaces its own block, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.streaming import runner

# Blocks that are merged into one of the next level, and levels above the first.
FAN, LEVELS = 32, 4


class ChangeTable:
    """Rows of ``schema`` (a DDL string), one for each value of ``keys``."""

    def __init__(self, path: str, keys: list[str], schema: str, sort_by: str | None = None):
        self.path = path
        self.keys = keys
        self.schema = f"{schema}, batch_id BIGINT"
        # Blocks sorted by a column let later reads skip row groups of other values.
        self.sort_by = sort_by

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Keep the changed rows of one trigger."""
        self._write(changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")), 0, batch_id)
        spark = changes.sparkSession
        for level in range(1, LEVELS + 1):
            size = FAN**level
            if (batch_id + 1) % size:
                break
            start = batch_id + 1 - size
            parts = [self._block(level - 1, start + i * size // FAN) for i in range(FAN)]
            self._write(self._newest(self._load(spark, parts)), level, start)

    def changed(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one trigger wrote."""
        return self._load(spark, [self._block(0, batch_id)]).drop("batch_id")

    def read(self, spark: SparkSession, batch_id: int | None, where=None) -> DataFrame:
        """The table after a trigger (none yet: empty), of the rows that satisfy
        ``where`` (a condition on the key columns, which reaches the files)."""
        if batch_id is None:
            return spark.createDataFrame([], self.schema).drop("batch_id")
        rows = self._load(spark, self._covering(batch_id))
        return self._newest(rows if where is None else rows.where(where)).drop("batch_id")

    def _covering(self, batch_id: int) -> list[str]:
        """The fewest blocks that hold all triggers up to ``batch_id``."""
        blocks, start = [], 0
        for level in range(LEVELS, -1, -1):
            while start + FAN**level <= batch_id + 1:
                blocks.append(self._block(level, start))
                start += FAN**level
        return blocks

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        newest = [F.max_by(c, "batch_id").alias(c) for c in values]
        return rows.groupBy(*self.keys).agg(*newest, F.max("batch_id").alias("batch_id"))

    def _block(self, level: int, start: int) -> str:
        return runner.sub(self.path, f"level-{level}", f"from-{start}")

    def _load(self, spark: SparkSession, blocks: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*blocks)

    def _write(self, rows: DataFrame, level: int, start: int) -> None:
        rows = rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows
        rows.write.mode("overwrite").parquet(self._block(level, start))
