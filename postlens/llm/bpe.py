"""BPE encoding and decoding by a prefix-sharing walk over distinct words.

A word's BPE encoding is the only split into tokens whose neighbours are
all *compatible*: building both from their characters never reaches a
better-ranked merge across their boundary. So the encoding of a prefix is
known from its last token and the encoding of the rest, and all words that
begin alike share it. Distinct words are visited in sorted order, which is
the depth-first order of their trie: the last-token states of the common
prefix stay on the stack and only the new letters are worked out.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm.columns import packed, unpacked
from postlens.llm.piece_ids import TEXTS_AT_A_TIME, PieceIds, id_lists
from postlens.llm.word_split import WordSplitter, byte_symbols

#: Moves a word's last character into a range of its own, so that one
#: character stands for one symbol, word end included.
WORD_END = 0x1000

END_OF_TIME = 1 << 60

#: Token pairs whose compatibility a task remembers.
MAX_PAIRS = 500_000


class WordBpe:
    """Encoder for a tokenizers file with a byte-level BPE over words with a word-end suffix.

    The file's normaliser and splitter must drop white space; a file of
    another kind raises ``ValueError``.
    """

    def __init__(self, path: str):
        splitter = WordSplitter(path)
        self._words_of = splitter.split
        model = splitter.spec.pop("model")  # large, and only needed here
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix:
            raise ValueError(f"{path} isn't a BPE over words with a word-end suffix")

        def symbols(token: str) -> str:
            if not token.endswith(suffix):
                return token
            token = token.removesuffix(suffix)
            return token[:-1] + chr(ord(token[-1]) + WORD_END)

        self._ids = {symbols(token): i for token, i in model["vocab"].items()}
        self._ranks: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (symbols(x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self._ids[left], self._ids[right]
            self._ranks[pair] = rank
            self._parts.setdefault(self._ids[left + right], (*pair, rank))
        missing = [c for c in byte_symbols() if c not in self._ids or chr(ord(c) + WORD_END) not in self._ids]
        if missing:
            raise ValueError(f"{path} lacks {len(missing)} byte symbols")
        self._fits: dict[tuple[int, int], bool] = {}
        self._spines: dict[tuple[int, int], list[tuple[int, int]]] = {}
        # A token that its own letters never merge into can't be part of any encoding.
        self._ids = {s: i for s, i in self._ids.items() if i not in self._parts or self._made(i)}

    def forget(self) -> None:
        """Drop what encoding has taught so far; results do not change."""
        self._fits.clear()
        self._spines.clear()

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """Pieces that stand at one edge (0 left, 1 right) of ``token`` while it is built, with
        the rank of the merge that ends each."""
        found = self._spines.get((token, side))
        if found is None:
            found, ended = [(token, END_OF_TIME)], token
            while ended in self._parts:
                piece, rank = self._parts[ended][side], self._parts[ended][2]
                found.append((piece, rank))
                ended = piece
            self._spines[token, side] = found
        return found

    def _crossed(self, left: int, right: int, until: int) -> bool:
        """Whether a merge ranked before ``until`` joins the two across their boundary."""
        for x, x_ends in self._spine(left, 1):
            for y, y_ends in self._spine(right, 0):
                rank = self._ranks.get((x, y))
                # Of equal merges the leftmost goes first, hence the different comparisons.
                if rank is not None and rank < until and rank < x_ends and rank <= y_ends:
                    return True
        return False

    def _made(self, token: int) -> bool:
        if token not in self._parts:
            return True
        left, right, rank = self._parts[token]
        return not self._crossed(left, right, rank) and self._made(left) and self._made(right)

    def _compatible(self, left: int, right: int) -> bool:
        if len(self._fits) > MAX_PAIRS:
            self._fits.clear()
        fit = self._fits[left, right] = not self._crossed(left, right, END_OF_TIME)
        return fit

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Unsigned 32-bit ids of each distinct word, given as symbols."""
        out: dict[str, bytes] = {}
        last, begins = [-1], [0]  # by prefix length: its last token and where that begins
        previous, tokens, fits = "", self._ids, self._fits
        for word in sorted(words):
            shared = len(os.path.commonprefix((previous, word)))
            del last[shared + 1 :], begins[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # Exactly one token can end here; short ones are the likeliest.
                for begin in range(end - 1, -1, -1):
                    token = tokens.get(word[begin:end])
                    if token is None:
                        continue
                    if begin:
                        fit = fits.get((last[begin], token))
                        if fit is None:
                            fit = self._compatible(last[begin], token)
                        if not fit:
                            continue
                    last.append(token)
                    begins.append(begin)
                    break
            found, at = [], len(word)
            while at:
                found.append(last[at])
                at = begins[at]
            out[word] = array("I", found[::-1]).tobytes()
            previous = word
        return out

    def _split(self, piece: str) -> list[str | bytes]:
        """The words of a piece with their ends marked; special tokens as unsigned 32-bit ids."""
        return [word[:-1] + chr(ord(word[-1]) + WORD_END) if isinstance(word, str) else array("I", [word]).tobytes()
                for word in self._words_of(piece)]

    def encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Ids of each piece of text without ASCII white space."""
        split = [self._split(piece.decode()) for piece in pieces]
        known = self.encode_words({word for words in split for word in words if isinstance(word, str)})
        for words in split:
            yield b"".join([known.get(word, word) for word in words])


@functools.cache
def _vocabulary(path: str) -> pa.Array:
    """The vocabulary's strings by id; decoding needs nothing else."""
    tokenizer = Tokenizer.from_file(path)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))], pa.string())


@functools.cache
def _word_bpe(path: str) -> WordBpe:
    """One encoder for each file and Python worker: reading the file takes a second."""
    return WordBpe(path)


def _id_lists(batches: Iterator[pa.Array], path: str) -> Iterator[pa.ListArray]:
    """The ids of a task's texts, some texts at a time.

    Python workers outlive a task and serve other operators next. So what
    this one has learned about its words goes when it ends.
    """
    words = _word_bpe(path)
    known = PieceIds(words.encode_pieces)
    try:
        for texts in batches:
            for start in range(0, len(texts), TEXTS_AT_A_TIME):
                yield id_lists(known.encode(texts.slice(start, TEXTS_AT_A_TIME)))
    finally:
        del known
        words.forget()
        pa.default_memory_pool().release_unused()


def _texts(lists: pa.ListArray, path: str) -> pa.Array:
    """The tokens of each list of ids, joined with blanks."""
    joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, _vocabulary(path).take(lists.values)), " ")
    return pc.if_else(lists.is_null(), None, joined) if lists.null_count else joined


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", output: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    Equal to the tokenizers library's ``encode`` without added special
    tokens, truncation or padding. A null or empty text has no ids. Other
    columns stay; one named like the output is replaced.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _id_lists(batches, tokenizer_path)

    work = docs.select(packed(docs), ids(docs[text]).alias("ids"))
    return work.select(unpacked(docs, {output: F.col("ids")}))


def decode(docs: DataFrame, tokenizer_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for, special tokens included.

    These tokenizer files name no decoder, so the library's ``decode``
    joins the tokens with blanks, and so does this. Null ids give null, no
    ids the empty text. Other columns stay; one named like the output is
    replaced.
    """

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return _texts(lists, tokenizer_path)

    work = docs.select(packed(docs), texts(docs[ids]).alias("text"))
    return work.select(unpacked(docs, {output: F.col("text")}))


def round_trip(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` and ``decoded``, as ``encode`` and then ``decode`` do, but encode only once.

    Spark repeats a Python function for each later one that uses its result.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in _id_lists(batches, tokenizer_path):
            yield pa.StructArray.from_arrays([lists, _texts(lists, tokenizer_path)], ["ids", "decoded"])

    work = docs.select(packed(docs), both(docs[text]).alias("found"))
    return work.select(unpacked(docs, {"ids": F.col("found.ids"), "decoded": F.col("found.decoded")}))
