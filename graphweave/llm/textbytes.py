"""Numpy views of text columns: raw UTF-8 bytes, rolling hashes, words and word shingles.

Everything works on one block of texts at a time, laid end to end in one byte array with an
offset per text, so that tasks hold a few dozen megabytes however large their partition is. Only a
single text longer than a block makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BYTES = np.ones(256, dtype=np.uint8)
_WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = 0
#: Thai and Lao, Burmese, Khmer, Japanese and Chinese, and full-width forms.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF))
_powers: dict[str, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    key = "inverse" if inverse else "base"
    if key not in _powers or len(_powers[key]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _BASE_INVERSE if inverse else _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers[key][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


@dataclass
class Block:
    """Some texts end to end: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``; null texts are empty."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column in blocks of about ``block_bytes``, none left out or cut."""
    pa.default_memory_pool().release_unused()  # what earlier columns took; idle workers would keep it
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span in constant time (Karp and Rabin)."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, the same wherever the span stands."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def runs(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray,
         cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes of one kind inside a text; kind 0 separates.

    ``kinds`` gives each byte value its kind. Runs also end at the places in ``cuts``.
    """
    kind = kinds[data]
    change = np.ones(len(data) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    if cuts is not None:
        change[cuts] = True
    edges = np.flatnonzero(change)
    full = kind[edges[:-1]] != 0
    return edges[:-1][full], edges[1:][full]


def unspaced_characters(data: np.ndarray) -> np.ndarray:
    """Starts and ends of the characters of scripts that put no spaces between words."""
    at = np.flatnonzero(data[:-2] >= 0xE0) if len(data) > 2 else np.zeros(0, dtype=np.int64)
    code = (data[at].astype(np.int64) & 15) << 12 | (data[at + 1].astype(np.int64) & 63) << 6 | data[at + 2] & 63
    three = data[at] < 0xF0
    found = np.zeros(len(at), dtype=bool)
    for first, last in UNSPACED:
        found |= three & (code >= first) & (code <= last)
    far = at[(data[at] == 0xF0) & (data[at + 1] >= 0xA0)]  # ideographs beyond 0x20000
    return np.concatenate((at[found], at[found] + 3, far, np.minimum(far + 4, len(data))))


@dataclass
class Words:
    """The words of a block: a hash for each, and for each text the index of its first word."""

    hashes: np.ndarray
    offsets: np.ndarray


def words(block: Block, kinds: np.ndarray = _WORD_BYTES, lower: bool = True, split_unspaced: bool = False) -> Words:
    """Words between white space (bytes 0x20 and 0x09 to 0x0D), with A-Z taken as a-z.

    With ``split_unspaced``, characters of scripts that put no spaces between words are a word each.
    """
    data = _LOWER[block.data] if lower else block.data
    starts, ends = runs(data, block.offsets, kinds, unspaced_characters(data) if split_unspaced else None)
    return Words(span_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, block.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words and the text it is in; a shorter text is one run as a whole."""
    n = np.diff(found.offsets)
    owner = np.repeat(np.arange(len(n)), n)
    h = found.hashes
    full = len(h) - size + 1
    runs = np.zeros(max(full, 0), dtype=np.uint64)
    for k in range(size if full > 0 else 0):
        runs = runs * np.uint64(_BASE) + h[k : k + full]
    whole = owner[:full] == owner[size - 1 :] if full > 0 else np.zeros(0, dtype=bool)
    out, out_owner = [mix(runs[whole])], [owner[:full][whole] if full > 0 else owner[:0]]
    for length in range(1, size):
        short = np.flatnonzero(n == length)
        value = np.full(len(short), length, dtype=np.uint64)
        for k in range(length):
            value = value * np.uint64(_BASE) + h[found.offsets[short] + k]
        out.append(mix(value))
        out_owner.append(short)
    return np.concatenate(out), np.concatenate(out_owner)


def distinct_shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingles, sorted, end to end, and the offset of every text's set."""
    values, owner = shingles(words(block), size)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(block) + 1))
