"""Words, shingles and MinHash signatures of whole Arrow text columns, without a loop over rows.

A block of texts is one byte array with the bounds of each text in it. Words
are runs of bytes other than space, tab and line breaks (``\\x09``-``\\x0D``);
every hash is 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SHINGLE_BYTES = 8
BLOCK_BYTES = 2 << 20

_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_random = np.random.default_rng(20240611)
_BYTE = _random.integers(1, 2**63, 256, dtype=_U)
_BASE = 0x9E3779B97F4A7C15
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_STEP = _random.integers(1, 2**63, max(SHINGLE_WORDS, 16), dtype=_U) | _U(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with its bits scattered, so that any of them can choose a bucket."""
    x = x ^ (x >> _U(31))
    x *= _U(0x7FB5D329728EA185)
    x ^= x >> _U(27)
    x *= _U(0x81DADEF4BC2DD44D)
    x ^= x >> _U(33)
    return x


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, where one copy of each stands, and the place of every hash among them."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(hashes), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], order[new], places


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as texts were long."""

    up = down = np.ones(1, dtype=_U)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            factors = np.full(size, _BASE, dtype=_U)
            factors[0] = 1
            inverse = np.full(size, pow(_BASE, -1, 2**64), dtype=_U)
            inverse[0] = 1
            cls.up, cls.down = np.cumprod(factors, dtype=_U), np.cumprod(inverse, dtype=_U)
        return cls.up, cls.down


class Texts:
    """Consecutive texts: their bytes, the bounds of each text, and the bounds of their words."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.n = data, bounds, len(bounds) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that are ``inside``, none of which goes on into the next text."""
        cut = np.zeros(len(inside) + 1, dtype=bool)
        cut[self.bounds] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:-1]
        last[:-1] &= ~inside[1:] | cut[1:-1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def find_words(self) -> None:
        """Set ``starts`` and ``ends`` of all words, and ``word_bounds`` of each text among them."""
        self.starts, self.ends = self.runs(~_SPACE[self.data])
        self.word_bounds = np.searchsorted(self.starts, self.bounds)

    def word_hashes(self) -> np.ndarray:
        up, down = _Powers.of(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=_U)
        np.cumsum(_BYTE[self.data] * up[: len(self.data)], out=sums[1:])
        return mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def lines(self) -> tuple[Texts, np.ndarray]:
        """Every line, without its line break, as a text of its own, and each text's bounds among them."""
        breaks = np.flatnonzero(self.data == 10)
        before = np.searchsorted(breaks, self.bounds)
        ends = np.sort(np.concatenate([breaks - np.arange(len(breaks)), self.bounds[1:] - before[1:]]))
        return Texts(self.data[self.data != 10], np.concatenate([[0], ends])), before + np.arange(len(before))

    def written(self) -> np.ndarray:
        """Whether each text has a word."""
        seen = np.concatenate([[0], np.cumsum(~_SPACE[self.data], dtype=np.int32)])
        return seen[self.bounds[1:]] > seen[self.bounds[:-1]]

    def hashes(self) -> np.ndarray:
        """One hash of all bytes of each text."""
        up, down = _Powers.of(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=_U)
        np.cumsum(_BYTE[self.data] * up[: len(self.data)], out=total[1:])
        lengths = np.diff(self.bounds).astype(_U)
        return mixed((total[self.bounds[1:]] - total[self.bounds[:-1]]) * down[self.bounds[:-1]] + lengths * _STEP[1])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """The bytes between each start and end as a text of its own."""
        lengths = ends - starts
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        return Texts(self.data[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds)

    def distinct_words(self) -> tuple[Texts, np.ndarray]:
        """The distinct words, each a text of one word, and the place of every word among them."""
        _, first, at = distinct(self.word_hashes())
        words = self.cut(self.starts[first], self.ends[first])
        bounds = words.bounds
        words.starts, words.ends, words.word_bounds = bounds[:-1], bounds[1:], np.arange(len(bounds))
        return words, at

    def word_shingles(self, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's runs of ``size`` words, and each text's bounds among them.

        A text with fewer words has one shingle of all of them; one without words has none.
        """
        self.find_words()
        words = self.word_hashes()
        counts = np.diff(self.word_bounds)
        end = np.repeat(self.word_bounds[1:], counts)
        at = np.arange(len(words))
        total = words * _STEP[0]
        for k in range(1, size):
            total[:-k or None] += np.where(at[k:] < end[:-k], words[k:] * _STEP[k], _U(0))
        whole = (at + size <= end) | (at == np.repeat(self.word_bounds[:-1], counts))
        kept = np.concatenate([[0], np.cumsum(whole)])
        return mixed(total[whole]), kept[self.word_bounds]

    def letter_runs(self, sizes: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each size, hashes of the run of bytes that ends at each byte of a word, and of the run without that byte.

        Runs stop at the word's start, where padding fills them. Capital ASCII letters count as small ones.
        """
        lengths = self.ends - self.starts
        codes = _BYTE[_FOLDED[self.data[~_SPACE[self.data]]]]
        depth = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        before, found = np.zeros(len(codes), _U), []
        for k in range(1, max(sizes)):
            previous = np.full(len(codes), _BYTE[0], _U)
            previous[k:] = np.where(depth[k:] >= k, codes[:-k], _BYTE[0])
            before += previous * _STEP[k]
            if k + 1 in sizes:
                found.append((mixed(before + codes * _STEP[0]), mixed(before + _U(k))))
        return found

    def byte_shingles(self, size: int = SHINGLE_BYTES) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's runs of ``size`` bytes (8 at most), and each text's bounds among them.

        Different runs have different hashes. A shorter text has one shingle of all its bytes; an empty one has none.
        """
        windows = np.empty(len(self.data), "<u8")
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        for k in range(min(8, len(windows))):
            windows[k::8] = padded[k:k + 8 * len(windows[k::8])].view("<u8")
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths - size + 1, lengths > 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        found = windows[np.repeat(self.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])]
        if size < 8:
            found &= _U((1 << 8 * size) - 1)
        short = np.flatnonzero((lengths > 0) & (lengths < size))
        found[bounds[short]] &= (_U(1) << (8 * lengths[short]).astype(_U)) - _U(1)
        found *= _STEP[0]
        found ^= found >> _U(32)
        found *= _STEP[1]
        return found, bounds


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, Texts]]:
    """(row of the first text, texts) for stretches of about ``most`` bytes; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield row, Texts(data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def signatures(hashes: np.ndarray, bounds: np.ndarray, bins: int, first: int | None = None) -> np.ndarray:
    """One MinHash value for each of the ``first`` bins (all if None) of each set of hashes, from one pass over them.

    Each hash falls into one of ``bins`` (a power of two) and the least of a
    bin is its value. An empty bin borrows from a bin that its number chooses,
    alike for every set, so that two sets agree in a bin with a chance equal to
    their Jaccard similarity. An empty set has the greatest value throughout.
    """
    n = len(bounds) - 1
    least = np.full(n * bins, 0xFFFFFFFF, dtype=np.uint32)
    owner = np.repeat(np.arange(n) * bins, np.diff(bounds))
    np.minimum.at(least, owner + (hashes & _U(bins - 1)).astype(np.int64), (hashes >> _U(32)).astype(np.uint32))
    least = least.reshape(n, bins)
    full = least != 0xFFFFFFFF
    rows, empty = np.nonzero(~full[:, :first] & full.any(axis=1, keepdims=True))
    out, turn = least[:, :first].copy(), 0
    while len(rows):
        turn += 1
        lender = (mixed(empty.astype(_U) * _U(0x10001) + _U(turn)) & _U(bins - 1)).astype(np.int64)
        found = full[rows, lender]
        out[rows[found], empty[found]] = least[rows[found], lender[found]] + np.uint32(turn)
        rows, empty = rows[~found], empty[~found]
    return out


def prefixes(signature: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """For each row the first ``depth`` values of each of ``trees`` equal parts, hashed to one number a tree."""
    parts = signature.reshape(len(signature), trees, signature.shape[1] // trees)[:, :, :depth].astype(_U)
    total = np.arange(1, trees + 1, dtype=_U)[None, :] * _U(_BASE)
    for k in range(depth):
        total = mixed(total + parts[:, :, k] * _STEP[k])
    return total.view(np.int64)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of bounds, whole numbers wrapping round."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
