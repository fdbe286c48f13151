"""Language identification by compression.

Text compresses best after text of its own language. Each language gets a
zstandard raw-content dictionary, sampled from labelled documents; a text
is compressed after each of them, and the smallest result names its
language. Where the runner-up is nearly as small, the answer is flagged as
rejected.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.columns import packed, unpacked

UNDETERMINED = "und"

#: Labelled snippets for each language and their length: the bound on what
#: is learned, and on what reaches the driver.
SNIPPETS = 400
SNIPPET_CHARS = 300

#: Smallest share by which the runner-up has to be larger.
LEAST_MARGIN = 0.02

LEVEL = 3

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str | None) -> bytes:
    """Words in lower case with single blanks, so that case, digits and symbols don't count."""
    # Fractions and raised or circled numbers pass for letters in a pattern.
    words = _NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    return words.encode() if any(map(str.isalpha, words)) else b""


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", snippets: int = SNIPPETS) -> dict[str, bytes]:
    """A dictionary's content for each label, from up to ``snippets`` distinct document parts.

    Rows without text or label are left out. The parts are drawn by their
    hash, so reruns and other partitionings draw the same; copies of one
    text count once.
    """
    middle = F.greatest(F.lit(1), ((F.length(text) - SNIPPET_CHARS) / 2).cast("int"))
    parts = labelled.select(F.col(label).alias("label"), F.substring(F.col(text), middle, F.lit(SNIPPET_CHARS)).alias("part"))
    parts = parts.where(F.col("label").isNotNull() & F.col("part").rlike(r"\p{L}"))
    parts = parts.withColumn("draw", F.xxhash64("part")).groupBy("label", "draw").agg(F.min("part").alias("part"))
    drawn = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    rows = parts.withColumn("drawn", drawn).where(F.col("drawn") <= snippets).orderBy("label", "drawn").collect()
    content: dict[str, list[bytes]] = {}
    for row in rows:
        content.setdefault(row.label, []).append(_letters(row.part))
    return {name: b" ".join(found) for name, found in content.items()}


@functools.lru_cache(maxsize=2)
def _compressors(profiles: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, content in profiles:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))
    return made


def identify(docs: DataFrame, profiles: dict[str, bytes], text: str = "text", least_margin: float = LEAST_MARGIN) -> DataFrame:
    """Add ``language``, ``score`` and ``accepted`` from each whole text.

    ``score`` is the share by which the runner-up's compressed text is
    larger (0 to 1); an answer counts as ``accepted`` from ``least_margin``
    on. A text that is null or has no letter, or any text without profiles,
    gets ``und``, 0 and false. Equal sizes go to the first label in order.
    Other columns stay; one named like an output is replaced.
    """
    ordered = tuple(sorted(profiles.items()))

    @F.arrow_udf("language string, score double, accepted boolean")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _compressors(ordered)
        for texts in batches:
            names, scores = [], []
            for value in texts:
                letters = _letters(value.as_py())
                sizes = sorted((len(c.compress(letters)), name) for c, (name, _) in zip(compressors, ordered)) if letters else []
                names.append(sizes[0][1] if sizes else UNDETERMINED)
                scores.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else float(bool(sizes)))
            accepted = [name != UNDETERMINED and score >= least_margin for name, score in zip(names, scores)]
            columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.StructArray.from_arrays(columns, ["language", "score", "accepted"])

    work = docs.select(packed(docs), found(docs[text]).alias("found"))
    return work.select(unpacked(docs, {k: F.col("found")[k] for k in ("language", "score", "accepted")}))
