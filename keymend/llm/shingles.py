"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

WORDS = 5
STEP = 0x9E3779B97F4A7C15  # odd


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and the number of each text's.

    Words are runs of characters without ASCII white space; A-Z count as a-z.
    """
    bare = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.ascii_split_whitespace(bare)
    coded = words.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    empty = pc.equal(bare, "").to_numpy(zero_copy_only=False)
    sizes = np.diff(words.offsets.to_numpy())
    return hashes[coded.indices.to_numpy()][np.repeat(~empty, sizes)], np.where(empty, 0, sizes)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of ``WORDS`` words in a row.  A shorter text has one
    shingle, all its words; a text without words has none.
    """
    words, sizes = word_hashes(texts)
    joined = np.zeros(len(words), np.uint64)
    for i in range(WORDS):
        joined[: len(words) - i] += words[i:] * np.uint64(pow(STEP, i + 1, 1 << 64))
    joined, sets, at = mix(joined), [], 0
    for n in sizes.tolist():
        if n >= WORDS:
            sets.append(np.unique(joined[at : at + n - WORDS + 1]))
        elif n:
            short = words[at : at + n] * powers(STEP, n + 1)[1:]
            sets.append(mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(n)))
        else:
            sets.append(np.zeros(0, np.uint64))
        at += n
    return sets
