"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlens.sources import workspace

#: Has Spark delete a query's shuffle files when the query ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to a new folder under the checkpoint folder and read back.

    Cuts the lineage, so what builds on it survives a lost executor
    without recomputing it, and lets several readers share the work. Once
    it is written, the shuffle files that it was made from are deleted.
    """
    path, conf = workspace.run_folder(table.sparkSession, name), table.sparkSession.conf
    before = conf.get(CLEAN_UP)
    conf.set(CLEAN_UP, "true")
    try:
        table.write.parquet(path)
    finally:
        conf.set(CLEAN_UP, before)
    return table.sparkSession.read.schema(table.schema).parquet(path)
