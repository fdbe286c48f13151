"""What each filter rule of the feed brings in.

A received envelope lists the rules that its post matched. The list may
hold anything; its entries are read one by one, so an entry of another type
doesn't hide the rules beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import schemas
from postlens.functions import hashtags as H
from postlens.functions import posts as P
from postlens.operators import ingest

_LIST = T.StructType([T.StructField("matching_rules", T.ArrayType(T.StringType()))])

# A string that begins like an object.
BRACED_STRING = r'"\s*\{'


def matched_rules(envelope: Column) -> Column:
    """The distinct rules an envelope lists, as structs of rule_id and rule_tag.

    Entries that aren't objects or have no id are left out. A string that
    holds an object's text is told from an object by its type as a variant.
    """
    entries = P.parse_object(envelope, _LIST)["matching_rules"]
    typed = F.when(envelope.rlike(BRACED_STRING), F.try_variant_get(F.try_parse_json(envelope), "$.matching_rules", "array<variant>"))

    def is_object(entry: Column, i: Column) -> Column:
        is_string = F.schema_of_variant(F.get(typed, i)) == "STRING"
        return F.startswith(entry, F.lit("{")) & ~F.coalesce(is_string, F.lit(False))

    rules = F.transform(F.filter(entries, is_object), lambda entry: F.from_json(entry, "id STRING, tag STRING"))
    named = F.transform(F.filter(rules, lambda r: r["id"].isNotNull()), lambda r: F.struct(r["id"].alias("rule_id"), r["tag"].alias("rule_tag")))
    return F.array_distinct(named)


def rule_report(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per rule: rule_id, rule_tag, posts, hashtags (the k most frequent tags of its posts).

    A post counts once for each of its rules. Each post adds a row without
    a word beside those of its tags, so posts and tags are counted by one
    aggregation, which folds a rule that all posts match before the shuffle;
    the ranking then sees one row for each rule and tag.
    """
    envelope = P.trim_whitespace(F.col("raw"))
    text = P.parse_object(envelope, schemas.ENVELOPE)["data"]["text"]
    posts = ingest.yielding_lines(lines, matched_rules(envelope).alias("rules"), H.tags(text).alias("tags"))
    words = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("tags", F.array().cast("array<string>")))
    rows = posts.select(F.inline("rules"), "tags").select("rule_id", "rule_tag", F.explode(words).alias("word"))
    counts = rows.groupBy("rule_id", "rule_tag", "word").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("rule_id", "rule_tag").orderBy(F.col("word").isNotNull(), F.desc("count"), "word")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    tags = F.collect_list(F.when(F.col("word").isNotNull(), F.struct("place", "word")))
    return top.groupBy("rule_id", "rule_tag").agg(
        F.sum(F.when(F.col("word").isNull(), F.col("count"))).alias("posts"), F.array_sort(tags)["word"].alias("hashtags")
    )
