"""Patched frame-of-reference blocks for token ids.

Ids are cut into blocks of 256. A block stores its minimum, and what each
id exceeds it by, packed at the width that fits most of the block; the
excess bits of the few outliers go to an exception list. Every block's
start is indexed, so a range of ids is read without unpacking the rest.

Layout (little-endian): count of ids and of exceptions (2 x u32); per
block minimum (u32), end of its packed words (u32), end of its exceptions
(u32) and width (u8, all padded to 8 bytes); packed words (u64); positions
of exceptions in their blocks (u8); their excess bits (u32).
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
LANE = 64

#: Share of a block's ids that the chosen width has to hold.
FITTING = 0.95


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1]


def pack(ids: np.ndarray) -> bytes:
    """Blocks of any number of unsigned 32-bit ids."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    full = np.empty(blocks * BLOCK, np.uint32)
    full[:n] = ids
    full[n:] = ids[-1] if n else 0  # padding that widens nothing
    full = full.reshape(blocks, BLOCK)
    lows = full.min(axis=1, initial=np.uint32(0xFFFFFFFF))
    over = full - lows[:, None]
    at = int(np.ceil(FITTING * BLOCK)) - 1
    widths = _widths(np.partition(over, at, axis=1)[:, at]) if n else np.empty(0, int)
    excess = (over.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype(np.uint32)
    block, place = np.nonzero(excess)
    ends = np.cumsum(widths * (BLOCK // LANE))
    words = np.zeros(int(ends[-1]) if n else 0, np.uint64)
    for width in np.unique(widths[widths > 0]):
        own = np.nonzero(widths == width)[0]
        kept = (over[own] & np.uint32((1 << int(width)) - 1)).reshape(-1, LANE).T.astype(np.uint64)
        lanes = np.zeros((int(width), kept.shape[1]), np.uint64)
        for i in range(LANE):
            word, bit = divmod(i * int(width), 64)
            lanes[word] |= kept[i] << np.uint64(bit)
            if bit + width > 64:
                lanes[word + 1] |= kept[i] >> np.uint64(64 - bit)
        size = int(width) * (BLOCK // LANE)
        words[(ends[own] - size)[:, None] + np.arange(size)] = lanes.T.reshape(len(own), size)
    head = b"".join([
        np.array([n, len(block)], "<u4").tobytes(), lows.astype("<u4").tobytes(), ends.astype("<u4").tobytes(),
        np.cumsum(np.bincount(block, minlength=blocks)).astype("<u4").tobytes(), widths.astype("u1").tobytes(),
    ])
    return b"".join([head, b"\0" * (-len(head) % 8), words.astype("<u8").tobytes(), place.astype("u1").tobytes(),
                     excess[block, place].astype("<u4").tobytes()])


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids from ``start`` to before ``stop`` (default: all), reading only their blocks."""
    n, n_exceptions = (int(x) for x in np.frombuffer(data, "<u4", 2))
    stop = n if stop is None else min(stop, n)
    if stop <= start:
        return np.empty(0, np.uint32)
    blocks = -(-n // BLOCK)
    lows, ends, exception_ends = np.frombuffer(data, "<u4", 3 * blocks, 8).reshape(3, blocks).astype(np.int64)
    widths = np.frombuffer(data, "u1", blocks, 8 + 12 * blocks).astype(np.int64)
    body = 8 + 13 * blocks
    body += -body % 8
    words = np.frombuffer(data, "<u8", int(ends[-1]), body)
    places = np.frombuffer(data, "u1", n_exceptions, body + 8 * len(words))
    excess = np.frombuffer(data, "<u4", n_exceptions, body + 8 * len(words) + n_exceptions)
    first, last = start // BLOCK, -(-stop // BLOCK)
    out = np.zeros((last - first, BLOCK), np.uint64)
    for width in np.unique(widths[first:last]):
        if not width:
            continue
        own = first + np.nonzero(widths[first:last] == width)[0]
        size = int(width) * (BLOCK // LANE)
        lanes = words[(ends[own] - size)[:, None] + np.arange(size)].reshape(-1, int(width)).T
        kept = np.empty((LANE, lanes.shape[1]), np.uint64)
        for i in range(LANE):
            word, bit = divmod(i * int(width), 64)
            kept[i] = lanes[word] >> np.uint64(bit)
            if bit + width > 64:
                kept[i] |= lanes[word + 1] << np.uint64(64 - bit)
        out[own - first] = (kept & np.uint64((1 << int(width)) - 1)).T.reshape(len(own), BLOCK)
    begin, end = int(exception_ends[first - 1]) if first else 0, int(exception_ends[last - 1])
    counts = np.diff(exception_ends[first:last], prepend=begin)
    block = np.repeat(np.arange(last - first), counts)
    shift = widths[first:last][block].astype(np.uint64)
    out[block, places[begin:end]] |= excess[begin:end].astype(np.uint64) << shift
    out += lows[first:last, None].astype(np.uint64)
    return out.reshape(-1)[start - first * BLOCK : stop - first * BLOCK].astype(np.uint32)
