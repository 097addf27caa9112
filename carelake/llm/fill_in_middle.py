"""Turn documents into fill-in-the-middle examples.

A text is cut at two places between units, a unit being a run of ASCII letters or any
other single character.  The parts are reordered behind markers, so that a model that
reads from left to right learns to write the middle after having seen both sides.

Units are never listed.  The UTF-8 bytes of many texts are viewed as 64-bit words, and
arithmetic on a word marks all its bytes that end a unit at once.  Counting the marks of
every word gives running totals; a cut is found by searching the totals for its word and
then selecting the mark inside that word.

Which units a text is cut at depends on its id and ``seed`` alone, so a run can be repeated.

Defined results: null and empty texts stay as they are (form ``plain``), and so do texts that
hold a marker.  Rows with equal ids are cut by the same random numbers; a missing id counts as
an empty one.  Columns other than the id and the text are not used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.blocks import BLOCK_BYTES, text_buffers
from carelake.llm.workers import map_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_SEVEN, _EIGHT = np.uint64(7), np.uint64(8)


def _letters(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is an ASCII letter."""
    lower = (words | _ONES * np.uint64(0x20)) & ~_HIGH
    from_a, past_z = lower + _ONES * np.uint64(0x80 - ord("a")), lower + _ONES * np.uint64(0x7F - ord("z"))
    return from_a & ~past_z & ~words & _HIGH


def _continuations(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that continues a character."""
    return words & ~(words << np.uint64(1)) & _HIGH


def _next(marks: np.ndarray) -> np.ndarray:
    """Marks moved to the byte before."""
    return marks >> _EIGHT | np.append(marks[1:], np.uint64(0)) << np.uint64(56)


class Marks:
    """Marked bytes, with the number of marks before any byte and the place of any mark."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.append(0, np.cumsum(np.bitwise_count(marks), dtype=np.int64))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marks lie before each byte."""
        below = (np.uint64(1) << (at & 7).astype(np.uint64) * _EIGHT) - np.uint64(1)
        return self.before[at >> 3] + np.bitwise_count(self.marks[at >> 3] & below)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The byte behind each mark, the first mark being number 1."""
        word = np.searchsorted(self.before, number) - 1
        wanted = (number - self.before[word]).astype(np.uint64)
        # Byte i of the product counts the marks up to byte i; subtracting leaves the high bit where there are enough.
        reached = (((self.marks[word] >> _SEVEN) * _ONES | _HIGH) - wanted * _ONES) & _HIGH
        return 8 * word + 9 - np.bitwise_count(reached)


def unit_marks(data: np.ndarray, bounds: np.ndarray) -> tuple[Marks, Marks]:
    """Marks on the last byte of every unit, and on the first byte of every character, of consecutive texts."""
    words = np.zeros(len(data) // 8 + 2, np.uint64)
    words.view(np.uint8)[:len(data)] = data
    words = words.astype("<u8", copy=False)
    letters, inner = _letters(words), _continuations(words)
    ends = ~_next(inner) & ~(letters & _next(letters)) & _HIGH
    # A unit ends with its text, whatever the next text starts with.
    last = bounds[1:][np.diff(bounds) > 0] - 1
    np.bitwise_or.at(ends, last >> 3, np.uint64(0x80) << (last & 7).astype(np.uint64) * _EIGHT)
    return Marks(ends), Marks(~inner & _HIGH)


def _numbers(seed: int, key: object) -> list[int]:
    """Four 32-bit random numbers that depend on the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, rate: int = 90,
                   suffix_first: int = 20) -> DataFrame:
    """Every document's example in ``output``, with its number of units ``n``, its form and the characters of its parts.

    ``rate`` percent of the texts are cut.  Of those, ``suffix_first`` percent have form ``spm`` (suffix, prefix,
    middle), the others ``psm``.  The rest has form ``plain`` and no parts.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    before, between, last = markers

    def examples(keys: list[object], data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        units, characters = unit_marks(data, bounds)
        drawn = np.array([_numbers(seed, k) for k in keys], np.int64)
        first = units.rank(bounds)
        n = np.diff(first)
        cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
        at = np.where(cuts > 0, units.after(np.maximum(first[:-1, None] + cuts, 1)), bounds[:-1, None])
        sizes = np.diff(characters.rank(np.column_stack([bounds[:-1], at])), axis=1)
        raw, forms, outputs = data.tobytes(), [], []
        for a, b, c, d, use, order in zip(bounds[:-1].tolist(), *at.T.tolist(), bounds[1:].tolist(),
                                          (drawn[:, 2] % 100 < rate).tolist(), (drawn[:, 3] % 100 < suffix_first).tolist()):
            whole = raw[a:d]
            if not whole or not use or any(m in whole for m in markers):
                forms.append("plain")
                outputs.append(whole)
            elif order:
                forms.append("spm")
                outputs.append(b"".join([between, raw[c:d], before, raw[a:b], last, raw[b:c]]))
            else:
                forms.append("psm")
                outputs.append(b"".join([before, raw[a:b], between, raw[c:d], last, raw[b:c]]))
        plain = np.array([f == "plain" for f in forms])
        return pa.RecordBatch.from_arrays(
            [pa.array(n), pa.array(forms), *[pa.array(s, pa.int64(), mask=plain) for s in sizes.T],
             pa.array(outputs, pa.binary()).view(pa.string())], names=["n", "form", "prefix_chars", "middle_chars", "output"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column(1))
            row = 0
            while row < len(batch):
                end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
                keys = batch.column(0).slice(row, end - row)
                made = examples(keys.to_pylist(), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
                yield pa.RecordBatch.from_arrays([keys, *made.columns], names=[key, *made.schema.names])
                row = end

    return map_batches(docs.select(key, text), run, f"`{key}` {docs.schema[key].dataType.simpleString()},"
                       "n bigint,form string,prefix_chars bigint,middle_chars bigint,output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from.  Each marker stands in it once, so the parts lie between them."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))) \
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output)
