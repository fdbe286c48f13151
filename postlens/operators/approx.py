"""Bounded-memory hashtag statistics for feeds with very many distinct tags.

* Distinct tags: an HLL sketch (``hll_sketch_agg``), one fixed-size
  register array per task, merged once; sketches are mergeable, so
  per-period sketches can be stored and unioned later.
* Top-k tags: Spark's ``approx_top_k``, a frequent-items sketch of at most
  ``capacity`` tags for each task, merged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.hashtags import top_k

# log2 of the HLL sketch size: 2^16 buckets, about 0.4% standard error.
DISTINCT_LG_K = 16
# Tags that a sketch keeps track of.
SUMMARY_CAPACITY = 4096


def distinct_tags(occurrences: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """occurrences (exact tag occurrences) and distinct_tags (estimate).

    The HLL sketch skips empty strings, so every tag is fed with a leading
    ``#``: the empty tag is a real tag and must be counted.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), F.col("word")), lg_k)
    return occurrences.agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.hll_sketch_estimate(sketch).alias("distinct_tags"),
    )


def approx_top_tags(occurrences: DataFrame, k: int = 10, capacity: int = SUMMARY_CAPACITY) -> DataFrame:
    """Top-k tags in bounded memory, in one pass: rank, word, count (an estimate)."""
    top = occurrences.agg(F.expr(f"approx_top_k(word, {k}, {capacity})").alias("top"))
    return top_k(top.select(F.inline("top")).withColumnRenamed("item", "word"), k)
