"""Words and hashes of many texts at once, computed on Arrow's own byte buffers.

A word is a maximal run of bytes other than the space and the five control
characters from tab to carriage return.  Texts are handled in blocks of a
quarter of a megabyte, so memory stays small however many rows an Arrow batch holds
(hashing takes about a hundred times a block); a single text longer than that is a
block of its own.

Hashes are 64-bit: every byte value has fixed random weights, and a word's hash joins
two weighted polynomials of its bytes, each modulo a prime.  (Modulo a power of two,
regular texts of two letters would have equal hashes whatever the weights.)  Hashes
depend on the word alone, so tasks on different machines agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_PRIMES = tuple(np.uint64(p) for p in (2_147_483_647, 2_147_483_629))
_BASES = (1_103_515_245, 1_664_525_017)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_WEIGHTS = np.random.Generator(np.random.PCG64(20)).integers(1, int(_PRIMES[1]), (2, 256), dtype=np.uint64)
_LOWER_WEIGHTS = _WEIGHTS.copy()
_LOWER_WEIGHTS[:, ord("A"):ord("Z") + 1] = _WEIGHTS[:, ord("a"):ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def unmix(h: np.ndarray) -> np.ndarray:
    """The values that ``mix`` turned into these."""
    back = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    h = (h ^ (h >> np.uint64(32))) * back
    h = (h ^ (h >> np.uint64(32))) * back
    return h ^ (h >> np.uint64(32))


def _rest(x: np.ndarray, prime: np.uint64) -> np.ndarray:
    """``x % prime``, by the faster division."""
    return x - x // prime * prime


def residues(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """64-bit numbers as mixed numbers below each prime."""
    return tuple(_rest(mix(values + np.uint64(i)), prime) for i, prime in enumerate(_PRIMES))


@lru_cache(maxsize=1)
def _powers(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each prime, the powers of its base and their inverses."""
    def powers(base: int, prime: np.uint64) -> np.ndarray:
        made = np.ones(1, np.uint64)
        while len(made) < size:
            made = np.append(made, _rest(made * np.uint64(pow(base, len(made), int(prime))), prime))
        return made

    return [(powers(b, p), powers(pow(b, -1, int(p)), p)) for b, p in zip(_BASES, _PRIMES)]


class Stretches:
    """Hashes of any stretch of a sequence, joined or with a gap, each in constant time.

    The sequence is given twice, as numbers below each of the two primes.
    """

    def __init__(self, *values: np.ndarray):
        self.powers = _powers(max(2 * BLOCK_BYTES, 1 << (len(values[0]) + 1).bit_length()))
        self.sums = []
        for value, (up, _), prime in zip(values, self.powers, _PRIMES):
            sums = np.zeros(len(value) + 1, np.uint64)
            np.cumsum(_rest(value * up[:len(value)], prime), out=sums[1:])
            self.sums.append(sums)

    @classmethod
    def of_numbers(cls, values: np.ndarray) -> Stretches:
        """Of 64-bit numbers."""
        return cls(*residues(values))

    def hashes(self, start: np.ndarray, end: np.ndarray, gap: np.ndarray | None = None, gap_end: np.ndarray | None = None) -> np.ndarray:
        """Hash of the items from start to end, leaving out those from gap to gap_end."""
        halves = []
        for sums, (_, down), prime in zip(self.sums, self.powers, _PRIMES):
            if gap is None:
                halves.append(_rest(_rest(sums[end] - sums[start], prime) * down[start], prime))
            else:
                head = _rest(_rest(sums[gap] - sums[start], prime) * down[start], prime)
                halves.append(_rest(head + _rest(sums[end] - sums[gap_end], prime) * down[start + gap_end - gap], prime))
        return mix(halves[0] << np.uint64(32) | halves[1])


@dataclass
class Block:
    """The words of some consecutive rows.

    ``starts`` and ``ends`` are byte offsets into ``data``; the words of row ``i``
    are those from ``first[i]`` to ``first[i + 1]``, its bytes from ``bounds[i]``.
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash per word, or per given stretch of bytes; ``lower`` folds A-Z to a-z first."""
        starts, ends = (self.starts, self.ends) if starts is None else (starts, ends)
        weights = _LOWER_WEIGHTS if lower else _WEIGHTS
        return Stretches(*[w[self.data] for w in weights]).hashes(starts, ends)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and bytes of a text column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)


def blocks(column: pa.Array) -> Iterator[Block]:
    """The words of a text column, block by block."""
    if not len(column):
        return
    offsets, data = text_buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        lo, hi = offsets[row], offsets[end]
        part, bounds = data[lo:hi], offsets[row:end + 1] - lo
        solid = np.zeros(len(part) + 2, dtype=bool)
        solid[1:-1] = ~SPACE[part]
        begins, stops = solid[1:] & ~solid[:-1], ~solid[1:] & solid[:-1]
        # A word ends with its row, whatever the next row starts with.
        inner = bounds[1:-1]
        cut = inner[solid[inner] & solid[inner + 1]]
        begins[cut] = stops[cut] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        yield Block(slice(row, end), part, bounds, starts, ends, np.searchsorted(starts, bounds))
        row = end
