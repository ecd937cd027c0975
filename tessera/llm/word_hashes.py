"""Words of whole Arrow batches as 64-bit hashes, computed with numpy.

Python code that touches each word of a large corpus one by one is slow.  These helpers
read the byte buffer of an Arrow string column directly: bytes are classed by a table,
runs of word bytes become words, and each word's hash is a sum over its bytes.  A hash
depends on the word alone, so it is the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
BLOCK_BYTES = 1 << 20
#: Sums over more bytes than this may be equal for different words made of the same bytes.
LONG_WORD = 256


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_PLACE = _powers(0x9E3779B97F4A7C15, 1 << 16)


def byte_codes(separators: bytes = WHITE_SPACE, fold_case: bool = False) -> np.ndarray:
    """A code per byte value; 0 marks a separator.  ``fold_case`` maps A-Z to a-z."""
    values = np.arange(256, dtype=np.uint64)
    if fold_case:
        values[ord("A"):ord("Z") + 1] += 32
    codes = mix64(values + np.uint64(1)) | np.uint64(1)
    codes[list(separators)] = 0
    return codes


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null counts as an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), rows


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes; a longer row is a block of its own."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, min(n, lo + 60_000, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1))
        yield lo, hi
        lo = hi


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray,
                digest_long: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some rows, and where each row's words start in them.

    With ``digest_long``, words of more than ``LONG_WORD`` bytes are told apart by a digest.
    """
    code = codes[data[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = code != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(code)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(code)) - starts[np.cumsum(first) - 1]
    hashes = mix64(np.add.reduceat(code * _PLACE[place & 0xFFFF], starts))
    if digest_long:
        last = np.flatnonzero(inside & np.append(first[1:] | ~inside[1:], True))
        for k in np.flatnonzero(last - starts >= LONG_WORD):
            digest = blake2b(code[starts[k]:last[k] + 1], digest_size=8).digest()
            hashes[k] = int.from_bytes(digest, "little")
    return hashes, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words in each row, with the row number of each.

    A row with fewer words has one run of all its words; a row without words has none.
    """
    sizes = np.diff(rows)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at, end = np.arange(len(words)), rows[1:][row]
    whole = (at + width <= end) | (at == rows[:-1][row])
    at, end, row = at[whole], end[whole], row[whole]
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total += np.where(at + k < end, words[np.minimum(at + k, len(words) - 1)], np.uint64(0)) * _PLACE[k + 1] if len(words) else total
    return mix64(total), row


def lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in the ascending ``keys``; -1 where absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, given the rows' offsets; 0 for an empty row."""
    running = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return running[rows[1:]] - running[rows[:-1]]
