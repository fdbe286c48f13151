"""Landing a topic into a table, each record exactly once.

Records are de-duplicated on their key across all triggers (streaming
state), decoded to text, and appended through the parquet sink, whose
commit log makes a replayed trigger land once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import posts as P
from postlens.streaming.analytics import distinct_record_stream

LANDED_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp")


def landed_records(records: DataFrame) -> DataFrame:
    """One row per record key with key and value decoded as UTF-8 text."""
    return distinct_record_stream(
        records,
        P.as_text(F.col("key")).alias("key"),
        P.as_text(F.col("value")).alias("value"),
        F.col("timestamp"),
    ).select(*LANDED_COLUMNS)
