"""Remove passages that repeat earlier text, by a compacted de Bruijn graph of word windows.

Every window of ``length`` consecutive words is an edge of a de Bruijn graph.  Most
windows occur once, and most repeated ones always occur in the same surroundings, so
the graph is compacted before it is searched.  Each window belongs to the smallest of
the short word groups inside it, its anchor; equal windows have equal anchors.  The
windows around one occurrence of an anchor form a path, stored as one row.

* An anchor that occurs once starts no repeat and is dropped.
* Of equal paths, all but the earliest are repeats as a whole, and stay one row each.
* An anchor with different paths branches: only there single windows are compared, and
  only those of each path's earliest occurrence.

Joins on anchors do both, and the coordinates of what repeats lead back to the text.
A word goes if some repeated window covers it; windows are judged on the input.

Defined results: null and empty texts have no words.  Words of kept text are joined by
one space.  Earlier means a smaller id, or the same id and a smaller position.  Rows
that share an id are taken for copies of one document, and keep or lose the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.blocks import Block, Stretches, blocks, mix
from carelake.llm.staging import stage
from carelake.llm.workers import map_batches

ANCHOR_WORDS = 4


class Windows:
    """Hashes of any run of a block's words."""

    def __init__(self, block: Block):
        self.words = block.hashes(lower=False)
        self.doc = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first))
        self.run = Stretches.of_numbers(self.words).hashes


def _paths(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Each anchor occurrence of a block: anchor, path digest, text number, first window and number of windows."""
    w = Windows(block)
    if len(w.words) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    groups = w.run(np.arange(len(w.words) - ANCHOR_WORDS + 1), np.arange(ANCHOR_WORDS, len(w.words) + 1))
    inside = np.lib.stride_tricks.sliding_window_view(groups, length - ANCHOR_WORDS + 1)
    at = np.flatnonzero(w.doc[:len(inside)] == w.doc[length - 1:])
    anchor = at + inside.argmin(axis=1)[at]
    first = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(at) != 1))[:len(at)])
    count = np.diff(np.append(first, len(at)))
    start, anchor = at[first], anchor[first]
    path = mix(w.run(start, start + count + length - 1) + (anchor - start).astype(np.uint64))
    doc = w.doc[start]
    return groups[anchor].view(np.int64), path.view(np.int64), doc, start - block.first[doc], count


def _all_paths(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                anchor, path, doc, start, count = _paths(block, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(path), batch.column(0).take(pa.array(doc + block.rows.start)),
                     pa.array(start, pa.int32()), pa.array(count, pa.int32())], names=["anchor", "path", "doc", "start", "windows"])

    return map_batches(docs.select(key, text), run,
                       f"anchor bigint,path bigint,doc {docs.schema[key].dataType.simpleString()},start int,windows int")


def _with_places(docs: DataFrame, places: DataFrame, key: str, text: str, how: str) -> DataFrame:
    """Documents with the (start, windows) places that were found in each, as ``_places``."""
    by_doc = places.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("start", "windows")).alias("_places"))
    return docs.select(key, text).join(by_doc, F.col(key) == F.col("_doc"), how).select(
        key, text, F.col("_places.start").alias("start"), F.col("_places.windows").alias("windows"))


def _each(batch: pa.RecordBatch, block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every text of a block, its number and its places."""
    for i in range(len(block.first) - 1):
        start = batch.column(2)[block.rows.start + i].values
        if start is not None and len(start):
            yield i, start.to_numpy(), batch.column(3)[block.rows.start + i].values.to_numpy()


def _single_windows(docs: DataFrame, places: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """The windows of branching paths one by one: digest, document and start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                w, doc, at = Windows(block), [], []
                for i, start, count in _each(batch, block):
                    own = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                    own = own[own + length <= block.first[i + 1] - block.first[i]]
                    doc.append(np.full(len(own), i))
                    at.append(own)
                doc, at = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (doc, at))
                begin = block.first[doc] + at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w.run(begin, begin + length).view(np.int64)), batch.column(0).take(pa.array(doc + block.rows.start)),
                     pa.array(at, pa.int32())], names=["window", "doc", "start"])

    return map_batches(_with_places(docs, places, key, text, "inner"), run,
                       f"window bigint,doc {docs.schema[key].dataType.simpleString()},start int")


def _repeats(found: DataFrame, content: str) -> DataFrame:
    """The rows whose content also stands earlier."""
    first = found.groupBy(content, "doc").agg(F.min("start").alias("start"), F.count(F.lit(1)).alias("times")).groupBy(content).agg(
        F.min("doc").alias("first_doc"), F.min_by("start", "doc").alias("first_start"), F.sum("times").alias("times")).filter("times > 1")
    return found.join(first, content).filter("doc != first_doc or start != first_start")


def repeated_places(docs: DataFrame, length: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of windows that also stand earlier: document, first word and number of windows."""
    paths = _all_paths(docs, length, key, text)
    often = paths.groupBy("anchor").count().filter("count > 1").select("anchor")
    paths = stage(paths.join(often, "anchor", "left_semi"), "repeated-anchors")
    first = stage(paths.groupBy("path", "doc").agg(
        F.min("start").alias("start"), F.count(F.lit(1)).alias("times"), F.min("anchor").alias("anchor"), F.min("windows").alias("windows"))
        .groupBy("path").agg(F.min("doc").alias("first_doc"), F.min_by("start", "doc").alias("first_start"), F.sum("times").alias("times"),
                             F.min("anchor").alias("anchor"), F.min("windows").alias("windows")), "distinct-paths")
    whole = paths.select("path", "doc", "start", "windows").join(first.filter("times > 1").select("path", "first_doc", "first_start"), "path") \
        .filter("doc != first_doc or start != first_start").select("doc", "start", "windows")
    branching = first.groupBy("anchor").count().filter("count > 1").select("anchor")
    once = first.join(branching, "anchor", "left_semi").select(F.col("first_doc").alias("doc"), F.col("first_start").alias("start"), "windows")
    single = stage(_single_windows(docs, once, length, key, text), "branching-windows")
    return whole.unionByName(_repeats(single, "window").select("doc", "start", F.lit(1).alias("windows")))


def drop_repeated_passages(docs: DataFrame, length: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's text without the words that repeat earlier passages, with word counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                n = len(block.first) - 1
                depth = np.zeros(len(block.starts) + 1, np.int64)
                for i, start, count in _each(batch, block):
                    begin = np.minimum(block.first[i] + start, block.first[i + 1])
                    np.add.at(depth, begin, 1)
                    np.add.at(depth, np.minimum(begin + count + length - 1, block.first[i + 1]), -1)
                kept = np.cumsum(depth[:-1]) == 0
                left = np.append(0, np.cumsum(kept))[block.first]
                # Every kept word moves behind the one before it, with one space between them.
                starts, size = block.starts[kept], (block.ends - block.starts)[kept] + 1
                at = np.cumsum(size) - size
                source = np.arange(int(size.sum())) + np.repeat(starts - at, size)
                data = block.data[np.minimum(source, len(block.data) - 1)] if len(source) else np.zeros(0, np.uint8)
                data[at + size - 1] = 0x20
                bounds = np.append(at, size.sum())[left]
                data = data.tobytes()
                texts = [data[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                words = np.diff(block.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.rows.start, n), pa.array(texts, pa.string()), pa.array(words), pa.array(words - np.diff(left))],
                    names=[key, text, "n_words", "n_removed"])

    places = repeated_places(docs, length, key, text)
    return map_batches(_with_places(docs, places, key, text, "left"), run,
                       f"{key} {docs.schema[key].dataType.simpleString()},{text} string,n_words bigint,n_removed bigint")
