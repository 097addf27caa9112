"""Find benchmark items inside documents, small edits included.

Texts are compared in lower case with runs of white space as one space.  An item of
``n`` characters may differ by ``n * max_error`` edits.  Cut into one piece more than
that, at least one piece of every true match is unedited, so exact hits of pieces
(found for all items at once by an automaton) lead to every match.  Each hit is
verified by Myers' bit-parallel edit distance over the surrounding text.

Items travel to the workers in blocks of bounded size, one pass over the documents
per block, so a benchmark of any size works; the usual one is a single block.

Defined results: null and empty documents match nothing.  Items shorter than
``min_chars`` are too common to show a leak and are left out.  Repeated items and
documents are matched alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.workers import map_batches

MAX_ERROR = 0.06
MIN_CHARS = 40
BLOCK_CHARS = 8 << 20


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """An item cut into ``errors + 1`` nearly equal pieces, with their places."""
    bounds = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:])]


def letter_masks(pattern: str) -> dict[str, int]:
    """For every letter, the places where the pattern holds it, as bits."""
    masks: dict[str, int] = {}
    for i, letter in enumerate(pattern):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Smallest edit distance between the pattern and any part of a text, and where that part ends."""
    full, last = (1 << length) - 1, 1 << length - 1
    plus, minus, score = full, 0, length
    best, end = length, 0
    for i, letter in enumerate(text, 1):
        eq = masks.get(letter, 0)
        vertical = eq | minus
        horizontal = ((eq & plus) + plus ^ plus) | eq
        up, down = minus | ~(horizontal | plus) & full, plus & horizontal
        score += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if score < best:
            best, end = score, i
    return best, end


class Matcher:
    """All items of a block, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], max_error: float):
        self.items = [(key, text, int(len(text) * max_error), letter_masks(text)) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, errors, _) in enumerate(self.items):
            for at, piece in pieces(text, errors):
                places.setdefault(piece, []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, tuple[int, int]]:
        """Items found in a normalized text: key to (smallest distance, end of that match)."""
        found: dict[int, tuple[int, int]] = {}
        tried = set()
        for last, (size, where) in self.automaton.iter(text):
            for number, at in where:
                start = last + 1 - size - at
                key, item, errors, masks = self.items[number]
                if (number, start) in tried or found.get(key, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                low = max(0, start - errors)
                distance, end = best_match(masks, len(item), text[low:start + len(item) + errors])
                if distance <= errors and distance < found.get(key, (errors + 1,))[0]:
                    found[key] = distance, low + end
        return found


def _blocks(benchmark: DataFrame, key: str, text: str, min_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(key, text).toLocalIterator():
        item = normalized(row[text])
        if len(item) >= min_chars:
            block.append((row[key], item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text",
               max_error: float = MAX_ERROR, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document and benchmark item it holds: edit distance, and where the match ends in the normalized text."""
    kinds = docs.select(key).schema.simpleString()[7:-1] + "," + benchmark.select(item_key).schema.simpleString()[7:-1]

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, max_error)
            for batch in batches:
                hits = [(k, item, *place) for k, body in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item, place in (matcher.search(normalized(body.as_py())) if items else {}).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([h[i] for h in hits], kind) for i, kind in enumerate([batch.schema.types[0], pa.int64(), pa.int32(), pa.int64()])],
                    names=[key, item_key, "distance", "match_end"])

        return map_batches(docs.select(key, text), run, f"{kinds},distance:int,match_end:bigint")

    return reduce(DataFrame.union, [search(items) for items in _blocks(benchmark, item_key, text, min_chars)])


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item."""
    leaked = find_leaks(docs, benchmark, key).select(F.col(key).alias("_leaked")).distinct()
    return docs.join(leaked, docs[key].eqNullSafe(F.col("_leaked")), "left_anti")
