"""Merkle-tree fingerprints of documents.

The leaves are short runs of words; they make up paragraphs (lines),
paragraphs make up sections, and sections the document. A node's digest is
the digest of its children's, so equal roots mean equal texts, and two
trees are compared from the root down: branches with equal digests are
equal throughout, and only differing ones are opened. Runs and sections
end where the content says so, not at fixed distances, so an insertion
shifts no later boundary.

A fingerprint is text: the root's digest, then the first digits of the
leaves' digests with a mark after each paragraph and section, which give
the tree's shape. It never holds the document's words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from postlens.llm.columns import packed, unpacked

#: Mean number of words in a leaf, and of paragraphs in a section.
LEAF_WORDS = 5
SECTION_PARAGRAPHS = 8

#: Most words in a leaf, for text without a boundary, such as one word over and over.
MOST_LEAF_WORDS = 20

#: Longer words are cut into parts of this length, so that text without blanks has leaves too.
WORD_CHARS = 16

#: Hexadecimal digits of a leaf that the fingerprint shows.
LEAF_DIGITS = 6

PARAGRAPH_END, SECTION_END, ROOT_END = ".", "/", ":"


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def _leaves(line: bytes) -> list[bytes]:
    """Digests of a line's runs of words."""
    words = line.split(b" ")
    if len(line) > WORD_CHARS * len(words) or max(map(len, words)) > WORD_CHARS:
        words = [w[i : i + WORD_CHARS] for w in words for i in range(0, len(w) or 1, WORD_CHARS)]
    leaves, start = [], 0
    for end, word in enumerate(words, 1):
        if not crc32(word) % LEAF_WORDS or end - start == MOST_LEAF_WORDS:
            leaves.append(_digest(b" ".join(words[start:end])))
            start = end
    if start < len(words):
        leaves.append(_digest(b" ".join(words[start:])))
    return leaves


def fingerprint_of(text: str | None) -> str:
    """The fingerprint of one text; null counts as empty."""
    shape: list[str] = []
    sections: list[bytes] = []
    paragraphs: list[bytes] = []
    for line in (text or "").encode().split(b"\n"):
        leaves = _leaves(line)
        shape += [leaf.hex()[:LEAF_DIGITS] for leaf in leaves]
        shape.append(PARAGRAPH_END)
        paragraphs.append(_digest(line))
        if not paragraphs[-1][0] % SECTION_PARAGRAPHS:
            shape.append(SECTION_END)
            sections.append(_digest(b"".join(paragraphs)))
            paragraphs = []
    sections.append(_digest(b"".join(paragraphs)))
    return _digest(b"".join(sections)).hex() + ROOT_END + "".join(shape)


def _size(branch: str) -> int:
    """Leaves below a branch."""
    return (len(branch) - branch.count(PARAGRAPH_END)) // LEAF_DIGITS


def _children(branches: Counter[str], level: int) -> Counter[str]:
    found: Counter[str] = Counter()
    for branch, n in branches.items():
        if level == 0:
            parts: Iterable[str] = branch.split(SECTION_END)
        elif level == 1:
            parts = branch.split(PARAGRAPH_END)
        else:
            parts = (branch[i : i + LEAF_DIGITS] for i in range(0, len(branch), LEAF_DIGITS))
        for part in parts:
            found[part] += n
    return found


def likeness_of(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common: 1 for equal texts, 0 for unrelated ones."""
    if a == b:
        return 1.0
    left, right = (x.partition(ROOT_END)[2] for x in (a, b))
    most = max(_size(x.replace(SECTION_END, "")) for x in (left, right))
    ours, theirs, common = Counter([left]), Counter([right]), 0
    for level in range(3):
        ours, theirs = _children(ours, level), _children(theirs, level)
        same = ours & theirs
        common += sum(_size(branch) * n for branch, n in same.items())
        ours, theirs = ours - same, theirs - same
    # Different texts of equal leaves, such as reordered ones, stay below 1.
    return min(common / most, 1 - 1e-6) if most else 0.0


def changed_paragraphs(old: str, new: str) -> list[int]:
    """Numbers (from 0) of the new text's lines that the old text lacks, from the fingerprints alone."""
    had = Counter(old.partition(ROOT_END)[2].replace(SECTION_END, "").split(PARAGRAPH_END)[:-1])
    changed = []
    for number, branch in enumerate(new.partition(ROOT_END)[2].replace(SECTION_END, "").split(PARAGRAPH_END)[:-1]):
        if had[branch]:
            had[branch] -= 1
        else:
            changed.append(number)
    return changed


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_of(text.as_py()) for text in texts], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
    return pa.array([None if a is None or b is None else likeness_of(a, b) for a, b in pairs], pa.float64())


def fingerprint(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add the Merkle fingerprint of each whole text.

    A null text has the fingerprint of the empty one. Other columns stay;
    one named like the output is replaced.
    """
    work = docs.select(packed(docs), _fingerprints(docs[text]).alias("made"))
    return work.select(unpacked(docs, {output: F.col("made")}))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Likeness (0 to 1) of two fingerprint columns; null if either is null."""
    return _likeness(left, right)
