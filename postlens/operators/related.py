"""For every tag, the tags most often used in the same posts.

Two tags are as similar as the posts that hold both are among the posts that
hold either. Counting all pairs of a post costs the square of its tags, so
posts with many tags are joined in two steps:

1. Each tag of a post is paired with its ``NEAR`` next tags. For nearly all
   posts these are all pairs. The shared posts counted so far are a lower
   bound, and so is the k-th best similarity that a tag reaches with them.
2. Of the other pairs, only those are counted whose tags are close enough in
   frequency: two tags held by a and b posts, a <= b, are at most a / b
   similar, so a pair below both tags' bounds can't be listed for either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.hashtags import record_tags

# Following tags of a post that each of its tags is paired with at first.
NEAR = 16
# A tag with at least one in so many of all occurrences is frequent; there are at most so many.
FREQUENT = 1000


def tag_sets(records: DataFrame) -> DataFrame:
    """Distinct sets of tags: tags (sorted, each once), posts (the distinct
    records with just these). Posts with the same tags are counted once."""
    tags = F.array_sort(F.array_distinct("tags"))
    sets = record_tags(records).where(F.size("tags") > 0).select(tags.alias("tags"))
    return sets.groupBy("tags").agg(F.count(F.lit(1)).alias("posts"))


def posts_per_tag(sets: DataFrame) -> DataFrame:
    """word, posts: the records that hold each tag."""
    held = sets.select(F.explode("tags").alias("word"), "posts")
    return held.groupBy("word").agg(F.sum("posts").alias("posts"))


def with_tag_columns(rows: DataFrame, key: str, tags: DataFrame, columns: dict[str, str], held: int) -> DataFrame:
    """``rows`` joined with columns of the table ``tags`` (word, posts, ...)
    on ``key``; ``columns`` names each of them anew. ``held`` is the sum of posts.

    Frequent tags are in many rows, which a join by tag would send to one
    task. They are at most ``FREQUENT``, so they are broadcast, and their
    rows are dealt out over all tasks of the join of the other tags.
    """
    names = [F.col(old).alias(new) for old, new in columns.items()]
    is_frequent = F.col("posts") * FREQUENT >= held
    value = F.struct(*names)
    frequent = tags.where(is_frequent).select(F.col("word").alias("frequent_word"), value.alias("frequent_value"))
    others = tags.where(~is_frequent).select(F.col("word").alias("other_word"), F.lit(0).alias("apart"), value.alias("other_value"))
    found = rows.join(F.broadcast(frequent), F.col(key) == F.col("frequent_word"), "left")
    found = found.withColumn("part", F.when(F.col("frequent_word").isNotNull(), F.xxhash64(*rows.columns) % FREQUENT + FREQUENT).otherwise(0).cast("int"))
    joined = found.join(others, (F.col(key) == F.col("other_word")) & (F.col("part") == F.col("apart")), "left")
    return joined.select(*rows.columns, F.coalesce("frequent_value", "other_value").alias("found")).select(*rows.columns, "found.*")


def _similarity(shared: Column) -> Column:
    return shared / (F.col("left_posts") + F.col("right_posts") - shared)


def _both_ways(pairs: DataFrame) -> DataFrame:
    """One row for each side of a pair: word, related, and the other columns."""
    others = [c for c in pairs.columns if c not in ("left", "right")]
    sides = F.array(F.struct(F.col("left").alias("word"), F.col("right").alias("related")),
                    F.struct(F.col("right").alias("word"), F.col("left").alias("related")))
    return pairs.select(F.explode(sides).alias("side"), *others).select("side.*", *others)


def _top(rows: DataFrame, k: int) -> DataFrame:
    """The k most similar tags of each tag, numbered; each task keeps k before the shuffle."""
    order = Window.partitionBy("word").orderBy(F.col("similarity").desc(), F.col("related"))
    return rows.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)


def _near_pairs(sets: DataFrame, near: int) -> DataFrame:
    """Posts that hold two tags at most ``near`` places apart in their set: left, right, shared."""
    placed = sets.select("posts", "tags", F.posexplode("tags").alias("place", "left"))
    following = F.explode(F.slice("tags", F.col("place") + 2, F.lit(near))).alias("right")
    pairs = placed.where(F.col("place") < F.size("tags") - 1).select("posts", "left", following)
    return pairs.groupBy("left", "right").agg(F.sum("posts").alias("shared"))


def _far_pairs(sets: DataFrame, bounds: DataFrame, near: int, held: int) -> DataFrame:
    """The further pairs of large sets that either tag may list: left, right, shared.

    A set's tags are sorted by the posts that hold them, so a tag's partners
    within reach follow it up to the first that is too frequent.
    """
    set_key = F.struct(F.xxhash64("tags"), F.hash("tags"))
    large = sets.where(F.size("tags") > near + 1).select(set_key.alias("set"), "tags", "posts")
    members = large.select("set", F.col("posts").alias("times"), F.posexplode("tags").alias("place", "word"))
    members = with_tag_columns(members, "word", bounds, {"posts": "posts", "least": "least"}, held)
    member = F.struct("posts", "least", "place", "word")
    regrouped = members.groupBy("set", "times").agg(F.array_sort(F.collect_list(member)).alias("members"))
    one = regrouped.select("times", "members", F.posexplode("members").alias("at", "one"))
    reach = F.filter(
        F.slice("members", F.col("at") + 2, F.size("members")),
        lambda other: (F.abs(other["place"] - F.col("one.place")) > near)
        & (F.col("one.posts") / other["posts"] >= F.least(F.col("one.least"), other["least"])),
    )
    pairs = one.select("times", "one.word", F.explode(reach).alias("other"))
    ordered = pairs.select("times", F.least("word", "other.word").alias("left"), F.greatest("word", "other.word").alias("right"))
    return ordered.groupBy("left", "right").agg(F.sum("times").alias("shared"))


def related_tags(sets: DataFrame, k: int = 10, near: int = NEAR) -> DataFrame:
    """The k tags most similar to each tag: word, rank, related, shared, similarity.

    ``sets`` is a stored table as ``tag_sets`` makes it: it is read several
    times. Ties go by tag; a tag that shares no post with another has no rows.
    """
    counts = posts_per_tag(sets)
    held = sets.agg(F.sum(F.col("posts") * F.size("tags"))).first()[0] or 0

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = with_tag_columns(pairs, "left", counts, {"posts": "left_posts"}, held)
        pairs = with_tag_columns(pairs, "right", counts, {"posts": "right_posts"}, held)
        return _both_ways(pairs.select("left", "right", "shared", _similarity(F.col("shared")).alias("similarity")))

    near_pairs = _near_pairs(sets, near)
    large = sets.where(F.size("tags") > near + 1)
    if large.isEmpty():
        return _top(compared(near_pairs), k).select("word", "rank", "related", "shared", "similarity")
    kth = _top(compared(near_pairs), k).where(F.col("rank") == k).select("word", F.col("similarity").alias("least"))
    bounds = counts.join(kth, "word", "left").select("word", "posts", F.coalesce("least", F.lit(0.0)).alias("least"))
    pairs = near_pairs.unionByName(_far_pairs(large, bounds, near, held)).groupBy("left", "right").agg(F.sum("shared").alias("shared"))
    return _top(compared(pairs), k).select("word", "rank", "related", "shared", "similarity")
