"""BPE ids, decoding and token files against the tokenizers library."""

import gc
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm import bpe, packed_blocks, token_files
from postlens.llm.piece_ids import PieceIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    kinds = [(32, 127), (0x80, 0x3000), (0x3000, 0xD7FF), (0x1F000, 0x1FB00), (9, 14), (0x300, 0x304)]
    odd = ["".join(chr(draw.randrange(*draw.choice(kinds))) for _ in range(draw.randrange(50))) for _ in range(800)]
    words = ["".join(draw.choice("aeinrstho") for _ in range(draw.randrange(1, 25))) for _ in range(3000)]
    return [None, "", " \n", "a<|endoftext|>b", "don't I'LL", "ΑΣ ΟΔΟΣ", "x" * 3000, " ".join(words), *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, t, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, IDS string").repartition(5)


def test_ids_and_decoded_text_equal_the_librarys(docs, texts):
    library = Tokenizer.from_file(PATH)
    found = bpe.decode(bpe.encode(docs, PATH), PATH)
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    for row in found.collect():
        ids = library.encode(texts[row.doc_id // 3] or "", add_special_tokens=False).ids
        assert row.ids == ids, row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_workers_forget_the_words_of_a_task(spark, docs):
    @F.udf("long")
    def remembered(_):
        held = gc.get_objects()
        return sum(isinstance(o, PieceIds) for o in held) + sum(len(o._fits) + len(o._spines) for o in held if isinstance(o, bpe.WordBpe))

    assert bpe.encode(docs, PATH).agg(F.sum(F.size("ids"))).first()[0] > 0
    assert spark.range(0, 16, 1, 16).agg(F.sum(remembered("id"))).first()[0] == 0


def test_token_files_read_back_in_order(spark, docs, texts, tmp_path):
    library, start = Tokenizer.from_file(PATH), 0
    token_files.write(docs, str(tmp_path / "files"), PATH, end_id=2)
    for i, row in enumerate(token_files.read(spark, str(tmp_path / "files")).orderBy("doc_id").collect()):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (3 * i, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_token_files_of_an_empty_table(spark, docs, tmp_path):
    token_files.write(docs.where(F.lit(False)), str(tmp_path / "files"), PATH, end_id=2)
    assert token_files.read(spark, str(tmp_path / "files")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
@pytest.mark.parametrize("most", [0, 1, 300, 49407, 2**32 - 1])
def test_blocks_round_trip(n, most):
    draw = np.random.default_rng(n)
    ids = draw.integers(0, most, n, dtype=np.uint32, endpoint=True)
    ids[: n // 100] = 2**32 - 1
    data = packed_blocks.pack(ids)
    assert (packed_blocks.unpack(data) == ids).all()
    start, stop = sorted(int(x) for x in draw.integers(0, n + 1, 2))
    assert (packed_blocks.unpack(data, start, stop) == ids[start:stop]).all()
