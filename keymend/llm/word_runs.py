"""Words of many texts at once, from their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20


def joined(texts: pa.Array, between: bytes) -> bytes:
    """The UTF-8 bytes of all texts with ``between`` after each one; null counts as empty."""
    return between.join([*(t or b"" for t in texts.cast(pa.large_binary()).to_pylist()), b""])


def chunks(data: bytes, cut_after: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about ``CHUNK_BYTES`` that end after ``cut_after``, as far as it occurs."""
    start = 0
    while start < len(data):
        cut = data.find(cut_after, start + CHUNK_BYTES)
        stop = len(data) if cut < 0 else cut + len(cut_after)
        yield data[start:stop]
        start = stop


def runs(data: np.ndarray, inside: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The longest runs of bytes that are ``inside``, as coded strings, and where each one starts."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return words.dictionary_encode(), starts
