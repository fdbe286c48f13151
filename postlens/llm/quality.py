"""Quality rules, applied to lines first and then to whole documents.

Each line is held against punctuation, navigation and boilerplate rules;
lines that fail go. A document that loses too much of its text that way,
has too few words or repeats itself too much is rejected. Everything is a
built-in Spark expression over the document's own row, so there is no
shuffle and no group that could grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import BLANKS, ROW, let, packed, unpacked, words_of

#: What counts as a symbol, as members of a character class.
SYMBOLS = r"#*$%&|<>"

#: Words in a repeated passage, and percentage of words in such passages beyond which a document fails.
WINDOW = 5
MOST_REPEATED = 20
LEAST_WORDS = 10

#: Largest share of a document's characters that the line rules may remove.
MOST_LOST = 0.5

#: A line fails with more symbols than this for each word...
MOST_SYMBOLS = 0.3
#: ...with more words than this share written in capitals or ended by "!!" (for lines of several words)...
MOST_SHOUTED = 0.7
#: ...or with more separators than this for each word.
MOST_SEPARATORS = 0.3

SEPARATOR = r"(^|\s)[|»›·•>]+(?=\s|$)"
SHOUTED = r"(?<![\p{L}\p{N}])\p{Lu}{2,}(?![\p{L}\p{N}])|!!"

#: Phrases of short notices that surround a text rather than belong to it.
BOILERPLATE = (
    r"(?i)\b(cookie policy|cookie settings|accept (all )?cookies|enable javascript|javascript is (disabled|required)|"
    r"all rights reserved|terms of (use|service)|privacy policy|sign (in|up) (to|for|with)|log in to|subscribe to our|"
    r"click here to|back to top|skip to (main )?content|share on (facebook|twitter)|add to cart)\b"
)
#: A line of such notices has one for every so many words; a sentence about them has more.
BOILERPLATE_WORDS = 7

#: A row of a table, whose bars are no symbols or separators.
TABLE_ROW = r"^\s*\|.*\|\s*$"

#: Found in every line that fails a rule, and in few others.
SUSPECT = rf"[{SYMBOLS}»›·•]|\p{{Lu}}{{2}}|!!|{BOILERPLATE}"


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a five-word passage found more than once among ``words``.

    Passages are told apart by 64-bit hashes.
    """

    def covered(starts: Column) -> Column:
        # A repeated passage covers five words, or as many as there are up to the next one's start.
        reach = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeats(passages: Column) -> Column:
        placed = F.sort_array(F.transform(passages, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda ordered: F.sort_array(F.transform(
            F.filter(ordered, lambda p, i: F.coalesce(p["h"] == F.get(ordered, i + 1)["h"], F.lit(False))
                     | (i > 0) & (p["h"] == F.get(ordered, i - 1)["h"])),
            lambda p: p["i"])))

    def passages(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
        passage = let(pairs, lambda own: F.transform(own, lambda pair, i: F.xxhash64(pair, F.get(own, i + 2), F.get(hashes, i + 4))))
        return F.slice(passage, F.lit(1), F.size(hashes) - WINDOW + 1)

    found = let(F.transform(words, lambda w: F.xxhash64(w)), passages)
    count = let(found, lambda own: F.when(F.size(F.array_distinct(own)) < F.size(own), let(repeats(own), covered)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def line_fails(line: Column) -> Column:
    """Whether a line breaks the symbol, capitals, navigation or boilerplate rule.

    Blank lines pass. No rule asks for a length or a final full stop alone,
    so headings, lists, tables and verse stay.
    """
    return let(F.when(line.rlike(TABLE_ROW), F.replace(line, F.lit("|"), F.lit(" "))).otherwise(line), _breaks_rule)


def _breaks_rule(line: Column) -> Column:
    n_words = F.regexp_count(line, F.lit(f"[^{BLANKS}]+"))
    symbols = F.regexp_count(line, F.lit(f"[{SYMBOLS}]"))
    return (
        (symbols > MOST_SYMBOLS * n_words) & (symbols >= 3)
        | (n_words >= 5) & (F.regexp_count(line, F.lit(SHOUTED)) > MOST_SHOUTED * n_words)
        | (n_words >= 5) & (F.regexp_count(line, F.lit(SEPARATOR)) > MOST_SEPARATORS * n_words)
        | line.rlike(BOILERPLATE) & (n_words <= BOILERPLATE_WORDS * F.regexp_count(line, F.lit(BOILERPLATE)))
    )


def assess(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures, the cleaned text and the verdict for each whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` describe the text as it came. ``base_failed`` holds
    for fewer than ten words or more than a fifth of them in repeated
    passages. ``cleaned`` is the text without the lines that fail a rule;
    ``kept`` is false if the text failed at the base or lost more than half
    of its characters. A null text counts as empty and isn't kept. Other
    columns stay; one named like an output is replaced.
    """
    work = docs.select(packed(docs), F.coalesce(docs[text], F.lit("")).alias("text"))
    work = work.select(ROW, "text", words_of(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    filled = F.filter("lines", lambda line: line.rlike(f"[^{BLANKS}]"))
    work = work.select(
        ROW, "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(filled, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.when(F.col("text").rlike(SUSPECT), F.array_join(F.filter("lines", lambda line: ~line_fails(line)), "\n"))
        .otherwise(F.col("text")).alias("cleaned"),
    )
    work = work.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                           | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    kept = ~F.col("base_failed") & (F.length("cleaned") >= (1 - MOST_LOST) * F.length("text"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "cleaned")
    return work.select(unpacked(docs, {**{name: F.col(name) for name in measures}, "kept": kept}))
