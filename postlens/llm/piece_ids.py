"""Token ids of whole texts, encoding each distinct white-space separated piece once.

Holds for tokenizers that drop white space before the merges (every piece
then has the same ids wherever it stands). Corpora repeat their words, so
a task encodes a small share of what it reads and copies the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Distinct pieces that a task remembers: the first it meets, and so the
#: frequent ones. Others are encoded anew each time; results do not change.
MAX_PIECES = 500_000

#: Texts whose pieces are held at a time.
TEXTS_AT_A_TIME = 1000

ID_BYTES = 4


class PieceIds:
    """Encodes texts through ``encode_pieces``, which maps new pieces to their unsigned 32-bit ids."""

    def __init__(self, encode_pieces: Callable[[list[bytes]], Iterable[bytes]], max_pieces: int = MAX_PIECES):
        self._encode_pieces = encode_pieces
        self._max_pieces = max_pieces
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Unsigned 32-bit ids of each text; none for a null or empty one."""
        texts = texts.cast(pa.large_binary())
        for start in range(0, len(texts), TEXTS_AT_A_TIME):
            # bytes.split() parts at ASCII white space alone; any other kind stays in its piece.
            pieces = [(text or b"").split() for text in texts.slice(start, TEXTS_AT_A_TIME).to_pylist()]
            passing = self._learn(pieces)
            for own in pieces:
                yield b"".join(map(self._known.__getitem__, own))
            for piece in passing:
                del self._known[piece]

    def _learn(self, pieces: list[list[bytes]]) -> list[bytes]:
        """Encode the new pieces; returns those that there is no room to remember."""
        new = list(set().union(*pieces) - self._known.keys())
        room = max(0, self._max_pieces - len(self._known))
        self._known.update(zip(new, self._encode_pieces(new), strict=True))
        return new[room:]


def id_lists(encoded: Iterable[bytes]) -> pa.ListArray:
    """Encoded texts as an Arrow array of integer lists."""
    encoded = list(encoded)
    ends = np.cumsum([0, *map(len, encoded)]) // ID_BYTES
    values = np.frombuffer(b"".join(encoded), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
