"""Personal data and the terms that give it away.

E-mail and IP addresses, payment cards and phone numbers are found by
pattern. Terms that share a text with such an entity may reveal it as well,
such as a name at the top of a letter that ends with an address. How strongly they do is measured on the whole
corpus: the pointwise mutual information of term and entity, as a share of
the entity's own information content. Terms over the threshold are
personal data too, in every document: a name gives the address away
wherever it stands. Sanitising replaces all of it by the name of its kind.

Everything is built from DataFrame operations and built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import BLANKS, ROW, blocks_of, let, packed, running, small, unpacked, words_of
from postlens.llm.components import components

#: Patterns by kind. A look-behind lets a match start only where a run of its characters starts, or
#: where the last match ended, so that long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"

#: Found in every text with a match of the kind, and quick to look for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"

SPAN = "array<struct<kind:string,start:int,end:int>>"

#: Share of the entity's information content that a term has to disclose.
LEAST_DISCLOSED = 0.8

#: Different texts in which a term has to meet the entity. Copies and near copies of a text repeat its
#: words, so they count as one, and words that merely stand in copied text reveal nothing.
LEAST_CONTEXTS = 3

#: Two texts are near copies if they agree in one of so many marks, each made of so many least hashes of
#: neighbouring words: nearly sure for texts that share two thirds of these, rare below a fifth.
MARKS, MARK_HASHES = 16, 4

#: Rows up to which a table of terms or documents is broadcast; larger ones are shuffled.
BROADCAST_ROWS = 100_000


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(_IP_PARTS),
        "card": _luhn(digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _placed(text: Column, pattern: str) -> Column:
    """Matches of a pattern as structs of start, end (code points, end exclusive) and value."""
    def spans(gaps: Column, values: Column) -> Column:
        # The text between matches gives their positions.
        ends = running(F.transform(values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)), lambda a, b: a + b)
        return let(ends, lambda ends: F.transform(values, lambda value, i: F.struct(
            (F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"))))

    return let(F.split(text, pattern, -1), lambda gaps: let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: spans(gaps, values)))


def _matches(text: Column, kind: str) -> Column:
    """Matches of a kind that hold, as structs of kind, start, end and value."""
    found = F.filter(_placed(text, PATTERNS[kind]), lambda s: _holds(kind, s["value"]))
    found = F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))


def _term(word: Column) -> Column:
    """A word in lower case without the punctuation around it."""
    return F.lower(F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))


#: What lies between two terms: a run without letters and digits that holds a blank.
_BETWEEN = rf"[^\p{{L}}\p{{N}}]*[{BLANKS}][^\p{{L}}\p{{N}}]*"


def _terms(text: Column) -> Column:
    """The different terms of a text, and an empty one."""
    return F.array_distinct(F.split(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), _BETWEEN))


def _entity(span: Column) -> Column:
    return F.xxhash64(span["kind"], F.lower(span["value"]))


def _spans(text: Column) -> Column:
    return F.concat(*[_matches(F.coalesce(text, F.lit("")), kind) for kind in PATTERNS])


def _marks(words: Column) -> Column:
    """Hashes of which near copies have some in common."""
    def least(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(MARKS * MARK_HASHES)),
                           lambda k: F.array_min(F.transform(pairs, lambda pair: F.xxhash64(pair, k))))

    pairs = let(words, lambda w: F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1))))
    return let(let(pairs, least), lambda found: F.transform(
        F.sequence(F.lit(0), F.lit(MARKS - 1)), lambda k: F.xxhash64(k, F.slice(found, k * MARK_HASHES + 1, MARK_HASHES))))


def _origins(texts: DataFrame) -> DataFrame:
    """``text_id`` and ``origin``, the same for near copies, of texts with ``marks``."""
    marks = texts.select("text_id", F.explode("marks").alias("mark"))
    firsts = marks.groupBy("mark").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last")).where("first < last")
    linked = components(marks.join(firsts, "mark").select("text_id", "first"))
    found = texts.select("text_id").join(small(linked, BROADCAST_ROWS), F.col("text_id") == F.col("node"), "left")
    return found.select("text_id", F.coalesce("component", "text_id").alias("origin"))


def entities(docs: DataFrame) -> DataFrame:
    """``text_id``, how many ``copies`` there are and the different ``entities``, for each different text."""
    found = docs.select(F.xxhash64("text").alias("text_id"), F.array_distinct(F.transform(_spans(docs["text"]), _entity)).alias("entities"))
    return found.groupBy("text_id").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"))


def revealing_terms(docs: DataFrame, held: DataFrame) -> DataFrame:
    """Pairs of ``entity`` and ``term`` over the disclosure threshold, with the share ``disclosed``.

    Any term of a text may reveal the entities in it, however far away it
    stands. ``held`` has the entities of ``docs``. Probabilities are shares
    of all different texts.
    """
    each = held.select("text_id", F.explode("entities").alias("entity"))
    often = each.groupBy("entity").agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAST_CONTEXTS).select("entity").checkpoint()
    each = each.join(small(often, BROADCAST_ROWS), "entity").checkpoint()

    # Only texts with such an entity are taken apart, once for all their copies and entities.
    holders = each.select("text_id").distinct()
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text").join(small(holders, BROADCAST_ROWS), "text_id", "left_semi")
    texts = texts.groupBy("text_id").agg(F.first("text").alias("text"))
    texts = texts.select("text_id", _terms(F.col("text")).alias("terms"), _marks(words_of(F.col("text"))).alias("marks")).checkpoint()
    each = each.join(_origins(texts), "text_id").checkpoint()
    with_entity = each.groupBy("entity").agg(F.countDistinct("origin").alias("with_entity")).where(F.col("with_entity") >= LEAST_CONTEXTS)
    each = each.join(small(with_entity, BROADCAST_ROWS), "entity")
    # Terms of too few texts go before each entity of a text meets its terms.
    terms = texts.select("text_id", F.explode("terms").alias("term")).where("term != ''")
    often = terms.groupBy("term").agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAST_CONTEXTS).select("term")
    meetings = each.join(terms.join(often, "term"), "text_id")
    both = meetings.groupBy("entity", "with_entity", "term", "origin").agg(F.count("*").alias("texts"))
    both = both.groupBy("entity", "with_entity", "term").agg(F.count("*").alias("both"), F.sum("texts").alias("texts"))
    both = both.where(F.col("both") >= LEAST_CONTEXTS).checkpoint()

    # Each of a text's copies counts as its share of one text.
    copied = held.where("copies > 1").select("text_id", "copies")
    words = docs.select(F.xxhash64("text").alias("text_id"), "text").join(small(copied, BROADCAST_ROWS), "text_id", "left")
    words = words.select((1 / F.coalesce("copies", F.lit(1))).alias("share"), F.explode(_terms(F.col("text"))).alias("term"))
    words = words.join(small(both.select("term").distinct(), BROADCAST_ROWS), "term", "left_semi")
    with_term = words.groupBy("term").agg(F.round(F.sum("share")).alias("with_term"))
    # Near copies with both count as one there too.
    counted = both.join(with_term, "term").withColumn("with_term", F.col("with_term") - F.col("texts") + F.col("both"))
    every = F.lit(held.count())
    information = F.log(every / F.col("with_entity"))
    mutual = F.log(F.col("both") * every / (F.col("with_entity") * F.col("with_term")))
    disclosed = F.when(information > 0, mutual / information).otherwise(0.0)
    return counted.select("entity", "term", disclosed.alias("disclosed")).where(F.col("disclosed") >= LEAST_DISCLOSED)


def _term_spans(text: Column, terms: Column) -> Column:
    """Where the words that are ``terms`` stand in a text, without the punctuation around them."""
    def bare(word: Column) -> Column:
        lead = F.length(F.regexp_extract(word["value"], r"^[^\p{L}\p{N}]*", 0))
        tail = F.length(F.regexp_extract(word["value"], r"[^\p{L}\p{N}]*$", 0))
        return F.struct(F.lit(TERM).alias("kind"), (word["start"] + lead).alias("start"), (word["end"] - tail).alias("end"))

    return F.transform(F.filter(_placed(text, f"[^{BLANKS}]+"), lambda word: F.array_contains(terms, _term(word["value"]))), bare)


def _sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts.

    What sticks out of an overlapping span is dropped with it. Reaching a
    place in a text means reading up to it, so the text is cut into the
    parts of blocks of spans first.
    """
    def cuts(spans: Column, ends: Column) -> Column:
        return F.transform(spans, lambda s, i: F.struct(F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("at"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))

    def replaced(block: Column) -> Column:
        first, last = block[0]["at"], F.element_at(block, -1)
        part = F.substring(text, first + 1, F.greatest(last["start"], last["at"]) - first)
        return let(part, lambda part: F.array_join(F.transform(block, lambda cut: F.when(cut["start"] >= cut["at"], F.concat(
            F.substring(part, cut["at"] - first + 1, cut["start"] - cut["at"]), F.lit("["), F.upper(cut["kind"]), F.lit("]"))).otherwise("")), ""))

    def whole(spans: Column, ends: Column) -> Column:
        parts = F.array_join(F.transform(blocks_of(cuts(spans, ends)), replaced), "")
        return F.concat(parts, F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return let(ordered, lambda spans: let(running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda ends: whole(spans, ends)))


def sanitise(docs: DataFrame) -> DataFrame:
    """Add ``spans``, all personal data of each whole text, and ``sanitised``, the text without it.

    ``docs`` has doc_id and text. Spans are structs of kind (email, ip,
    card, phone, then term), start and end in code points, end exclusive,
    ordered by kind as listed, then start. A null text has none and stays
    null. Other columns stay; those named like an output are replaced.
    """
    held = entities(docs).checkpoint()
    terms = revealing_terms(docs, held).checkpoint()
    words = docs.select(F.col("doc_id").alias("told_id"), F.explode(_terms(docs["text"])).alias("term"))
    told = words.join(small(terms.select("term").distinct(), BROADCAST_ROWS), "term")
    told = told.groupBy("told_id").agg(F.collect_set("term").alias("terms")).checkpoint()
    work = docs.select(packed(docs), docs["doc_id"].alias("id"), docs["text"].alias("text"), _spans(docs["text"]).alias("spans"))
    work = work.join(small(told, BROADCAST_ROWS), F.col("id").eqNullSafe(F.col("told_id")), "left")
    base = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    more = F.when(F.col("terms").isNotNull(), _term_spans(F.col("text"), F.col("terms"))).otherwise(F.array().cast(SPAN))
    work = work.select(ROW, "text", F.concat(base, more).alias("spans"))
    clean = F.when(F.size("spans") > 0, _sanitised(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return work.select(unpacked(docs, {"spans": F.col("spans"), "sanitised": clean}))
