"""Token-id files: documents encoded in id order and stored as patched frame-of-reference blocks.

A file is one shard of the documents, sorted by id. Its rows hold runs of
whole documents: their ids, where each one's tokens end, and the packed
tokens of the run (see ``packed_blocks``). The files are written through
Spark, so any store that the cluster reaches will do, and a lost executor
leaves no half-written file behind.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.packed_blocks import pack, unpack
from postlens.llm.piece_ids import ID_BYTES, MAX_PIECES
from postlens.llm.word_split import WordSplitter

#: Tokens after which a run of documents ends. One document is never cut.
RUN_TOKENS = 1 << 20

RUN = pa.schema([
    ("shard", pa.int32()), ("first_doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("blocks", pa.binary()),
])
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


class _Remembered(dict):
    """Encoded strings by string, each worked out when first looked up.

    The first ones, and so the frequent ones, are remembered; others are
    encoded each time.
    """

    def __init__(self, encode: Callable[[str | bytes], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, key: str | bytes) -> bytes:
        ids = self._encode(key)
        if len(self) < MAX_PIECES:
            self[key] = ids
        return ids


class LibraryIds:
    """The tokenizers library's ids of whole texts, as unsigned 32-bit integers.

    Its model encodes each distinct word once; pieces between white space
    are put together from their words.
    """

    def __init__(self, path: str):
        splitter = WordSplitter(path)
        model = splitter.tokenizer.model
        words = _Remembered(lambda word: array("I", [token.id for token in model.tokenize(word)]).tobytes())

        def encoded(piece: bytes) -> bytes:
            return b"".join([words[w] if isinstance(w, str) else array("I", [w]).tobytes() for w in splitter.split(piece.decode())])

        self._pieces = _Remembered(encoded)

    def of(self, text: bytes | None) -> bytes:
        """Ids of a whole text; none for a null or empty one."""
        return b"".join(map(self._pieces.__getitem__, text.split())) if text else b""


@functools.cache
def _library_ids(path: str) -> LibraryIds:
    """One encoder for each file and Python worker; what it remembers serves later tasks too."""
    return LibraryIds(path)


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode the whole text of every row and write the token files to ``path``, a new folder.

    ``docs`` has doc_id (unique, not null) and text; other columns are not
    stored. Each document ends with ``end_id``, also one whose text is null
    or empty. The tokenizer must split text into words in lower case (see ``word_split``). An
    empty table makes a folder that reads back as no documents.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _library_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.uint32(end_id).tobytes()
        names: list[int] = []
        held: list[bytes] = []
        size = 0

        def run() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // ID_BYTES for x in held])
            blocks = pack(np.frombuffer(b"".join(held), np.uint32))
            row = [shard, names[0], start, int(ends[-1]), names, ends, blocks]
            return pa.record_batch([pa.array([x], kind.type) for x, kind in zip(row, RUN, strict=True)], schema=RUN)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary()), strict=True):
                ids = encoder.of(text.as_py())
                names.append(doc_id.as_py())
                held.append(ids + end)
                size += len(ids) // ID_BYTES + 1
                if size >= RUN_TOKENS:
                    yield run()
                    names, held, start, size = [], [], start + size, 0
        if held:
            yield run()

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(runs, "shard int, first_doc_id long, start long, n_tokens long, doc_ids array<long>, "
                          "ends array<long>, blocks binary").write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start, n_tokens and ids.

    ``start`` counts the tokens of all documents with smaller ids, end ids
    included; ``ids`` are little-endian unsigned 32-bit integers.
    """
    runs = spark.read.parquet(path)
    # One row a shard: bounded by the number of files.
    shards = runs.groupBy("shard").agg(F.min("first_doc_id").alias("first"), F.sum("n_tokens").alias("size"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, ends, blocks = (batch.column(i)[row] for i in range(4))
                ends = np.array(ends.values, np.int64)
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                ids = unpack(blocks.as_buffer()).astype("<u4", copy=False)
                offsets = pa.py_buffer((np.append(begins, ends[-1]) * ID_BYTES).astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
                yield pa.record_batch([names.values, pa.array(begins + start.as_py()), pa.array(ends - begins), texts],
                                      schema=DOCUMENT)

    placed = runs.join(F.broadcast(shards), "shard")
    placed = placed.select((F.col("start") + F.col("shard_start")).alias("start"), "doc_ids", "ends", "blocks")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
