"""A language model over groups of words with interpolated modified Kneser-Ney smoothing.

Spark counts the words of the training documents and every word with the ``order - 1``
words before it.  Words are numbered by how frequent they are, so a group of them takes
few bytes.  The groups are dealt over many parts by their hashes, and each part is one file
in the shared folder.

Texts are scored by a join: tasks send the distinct groups of many texts to the parts that
they belong to, each part is read once and answers, and the answers return to their texts.
So a task holds one part at a time, however large the model is.

The probability of a word is the discounted share of its group among those that begin with
the same words, plus what the discounts leave times the word's probability after one word
less.  Shorter groups count the distinct words they follow instead of how often they occur,
except at the start of a text, where only the start mark comes before.  The last step is an
even choice among all known words and one unknown.  Texts begin after start marks and finish
with an end mark, which is scored as a word.

Words and groups are told apart by 64-bit hashes.  Counts are exact.

Defined results: null and empty texts consist of the end mark.  With no training
documents every word is unknown.  Repeated rows count and score like any others.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import Layout, find_each, opened, part_of, stored
from carelake.llm.blocks import blocks, mix
from carelake.llm.staging import number_rows, stage, stage_path, staged
from carelake.llm.workers import map_batches

START, END = (mix(np.array([x], np.uint64))[0] for x in (1, 2))
ORDER = 3
PART_TOKENS = 1 << 20
CHUNK_TOKENS = 1 << 20
SLICES = 2
UNKNOWN_ID, START_ID, FIRST_ID = range(3)
WORDS = (("id", "u4"), ("count", "i8"))
# What is known of a group: its count, how many words follow it, and how many different ones do so once, twice, and more often.
VALUES = 5
SENT = "part bigint,groups binary,size int,seen array<bigint>"
ASKED = "chunk bigint,size int,part bigint,groups binary,docs binary"


def group_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """A hash per group of words, given the groups' first words, second words and so on."""
    keys = words[0]
    for word in words[1:]:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C13) + word)
    return keys


def _keys(ids: np.ndarray) -> np.ndarray:
    """The same for groups of word numbers, one row of ``ids`` for each place in a group."""
    return group_keys([mix(i) for i in ids]) if len(ids) else np.zeros(ids.shape[1], np.uint64)


def _sorted(keys: np.ndarray) -> np.ndarray:
    """The places of keys in sorted order.  Sorting numbers that end with their places is several times faster than ``argsort``."""
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~mask | np.arange(len(keys), dtype=np.uint64)) & mask).astype(np.int64)
    found = keys[order]
    # Keys that differ in the replaced bits only may be out of order.
    return order if (found[1:] >= found[:-1]).all() else order[np.argsort(found, kind="stable")]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, where each stands, and which of them every key is."""
    order = _sorted(keys)
    found, which = keys[order], np.empty(len(keys), np.int64)
    new = np.append(True, found[1:] != found[:-1])[:len(found)]
    which[order] = np.cumsum(new) - 1
    return found[new], order[new], which


def _packed(rows: np.ndarray) -> bytes:
    """Rows of numbers, compressed byte by byte, without the bytes that none of them needs."""
    width = max(1, (int(rows.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(rows).view(np.uint8).reshape(*rows.shape, 8)
    planes = np.stack([planes[..., i] for i in range(width)])
    return np.array([width, *rows.shape], np.int64).tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    width, *shape = np.frombuffer(data, np.int64, 3).tolist()
    planes = np.frombuffer(pa.decompress(memoryview(data)[24:], width * shape[0] * shape[1], codec="zstd"), np.uint8).reshape(width, *shape)
    rows = np.zeros((*shape, 8), np.uint8)
    for i, plane in enumerate(planes):
        rows[..., i] = plane
    return rows.view(np.uint64)[..., 0]


def _packed_groups(rows: np.ndarray) -> bytes:
    """Groups in the order of their first words, of which only the steps are kept."""
    rows = rows[:, np.sort(rows[0] << np.uint64(32) | np.arange(rows.shape[1], dtype=np.uint64)) & np.uint64((1 << 32) - 1)]
    rows[0] = np.diff(rows[0], prepend=np.uint64(0))
    return _packed(rows)


def _unpacked_groups(data: bytes) -> np.ndarray:
    rows = _unpacked(data)
    rows[0] = np.cumsum(rows[0])
    return rows


def _by_part(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The parts that sorted keys belong to, and where."""
    part = part_of(keys, bits)
    begin = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(part)]):
        yield int(part[a]), slice(a, b)


def _summed(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the distinct groups, and the groups with their values added up."""
    keys = _keys(rows[:size])
    order = _sorted(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.concatenate([rows[:size, order[first]], np.add.reduceat(rows[size:, order], first, axis=1)])


def _groups(ids: np.ndarray, order: int) -> np.ndarray:
    """The group that ends with each word of texts that begin with a start mark: first words, second words and so on."""
    found, start = [ids], ids == START_ID
    for _ in range(1, order):
        found.append(np.where(start, np.uint64(START_ID), np.roll(found[-1], 1)))
    return np.stack(found[::-1])


def _numbered(batch: pa.RecordBatch, column: int, words: tuple[str, int, Layout]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in groups of about ``CHUNK_TOKENS``: their rows, word numbers with a start and an end mark each, the words' counts, and
    where the texts begin."""
    found, row, size = [], 0, 0
    for block in blocks(batch.column(column)):
        distinct, _, which = _distinct(np.insert(block.hashes(lower=True), block.first[1:], END))
        known = {name: value[which] for name, value in opened(*words).find(distinct).items()}
        first = block.first[:-1] + np.arange(len(block.first) - 1)
        found.append((np.insert(known["id"].astype(np.uint64), first, START_ID), np.insert(known["count"], first, 0), first + np.arange(len(first)) + size))
        size += len(found[-1][0])
        if size >= CHUNK_TOKENS or block.rows.stop == len(batch):
            yield slice(row, block.rows.stop), *(np.concatenate(x) for x in zip(*found))
            found, row, size = [], block.rows.stop, 0


def _word_counts(docs: DataFrame, text: str) -> DataFrame:
    """Hashes of words and end marks (``key``) with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.insert(block.hashes(lower=True), block.first[1:], END) for block in blocks(batch.column(0))]
            keys, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(count)], names=["key", "n"])

    return map_batches(docs.select(text), run, "key bigint,n bigint").groupBy("key").agg(F.sum("n").alias("count"))


def _sent(keys: np.ndarray, rows: np.ndarray, bits: int, size: int = 0, seen: list[int] | None = None) -> pa.RecordBatch:
    """Groups for the parts they belong to.  ``seen`` is how many groups of ``size`` words occur one to four times."""
    parts = [(part, _packed_groups(rows[:, at])) for part, at in _by_part(keys, bits)]
    rest = [None] * (len(parts) - 1)
    return pa.RecordBatch.from_arrays(
        [pa.array([p for p, _ in parts], pa.int64()), pa.array([g for _, g in parts], pa.binary()),
         pa.array([size, *rest], pa.int32()), pa.array([seen, *rest], pa.list_(pa.int64()))], names=["part", "groups", "size", "seen"])


def _counted(docs: DataFrame, text: str, words: tuple[str, int, Layout], order: int, bits: int) -> DataFrame:
    """All groups of ``order`` words with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, _, _ in _numbered(batch, 0, words):
                groups = _groups(ids, order)[:, ids != START_ID]
                yield _sent(*_summed(np.concatenate([groups, np.ones((1, groups.shape[1]), np.uint64)]), order), bits)

    return map_batches(docs.select(text), run, SENT)


def _part_file(folder: str, size: int, part: int) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{folder}/groups-{size}/{part}")


def _shorter(rows: np.ndarray, size: int) -> np.ndarray:
    """What groups of ``size`` words add to the values of those without their first and without their last word."""
    count, found = rows[size], np.zeros((size - 1 + VALUES, 2 * rows.shape[1]), np.uint64)
    ends, begins = found[:, :rows.shape[1]], found[:, rows.shape[1]:]
    # Before a start mark stand only start marks, so what begins with one keeps its count.
    ends[:size - 1], ends[size - 1] = rows[1:size], np.where(rows[1] == START_ID, count, 1) if size > 1 else 1
    begins[:size - 1], begins[size:] = rows[:size - 1], [count, count == 1, count == 2, count > 2]
    return found


def _store_groups(sent: DataFrame, folder: str, size: int, bits: int) -> DataFrame:
    """Write the parts of all groups of ``size`` words.  Returns what they add to shorter ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((part, groups) for batch in batches for part, groups in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for part, same in groupby(rows, lambda row: row[0]):
            _, groups = _summed(np.concatenate([_unpacked_groups(data) for _, data in same], axis=1), size)
            store, path = _part_file(folder, size, part)
            store.create_dir(os.path.dirname(path))
            passing = f"{path}.{uuid.uuid4().hex}"  # a task that runs again replaces the part whole
            with store.open_output_stream(passing) as out:
                out.write(_packed_groups(groups))
            store.move(passing, path)
            groups = groups[:, groups[size] > 0]  # the others only stand before words
            if groups.shape[1]:
                seen = np.bincount(np.minimum(groups[size], 5).astype(np.int64), minlength=6)[1:5].tolist()
                shorter = _shorter(groups, size)
                yield _sent(*_summed(shorter, size - 1), bits, size, seen) if size > 1 else pa.RecordBatch.from_arrays(
                    [pa.array([0]), pa.array([_packed(shorter.sum(axis=1, keepdims=True))], pa.binary()), pa.array([size], pa.int32()),
                     pa.array([seen], pa.list_(pa.int64()))], names=["part", "groups", "size", "seen"])

    return map_batches(_dealt(sent.select("part", "groups"), ["part"]), run, SENT)


def _dealt(rows: DataFrame, by: list[str], *then: str) -> DataFrame:
    """Rows that agree in some columns together, and sorted.  Few bytes can mean much work, so tasks aren't merged."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by).sortWithinPartitions(*by, *then)


def discounts(seen: dict[int, int]) -> list[float]:
    """What is taken from counts of one, two, and three or more, given how many were seen 1 to 4 times."""
    n1, n2, n3, n4 = (max(1, seen.get(i, 0)) for i in (1, 2, 3, 4))
    share = n1 / (n1 + 2 * n2)
    return [min(max(i - (i + 1) * share * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


@dataclass(frozen=True)
class Model:
    """Where a trained model and its words lie, its totals, what is known of all words together, and the discounts of groups by size."""

    folder: str
    words: tuple[str, int, Layout]
    bits: int
    tokens: int
    vocabulary: int
    whole: tuple[int, ...]
    discounts: tuple[tuple[float, ...], ...]

    @property
    def order(self) -> int:
        return len(self.discounts)


def train(docs: DataFrame, text: str = "text", order: int = ORDER) -> Model:
    """Count a model of groups of up to ``order`` words (two at least) over all given documents; store it in the shared folder."""
    if order < 2:
        raise ValueError("order must be 2 or more")
    folder = stage_path(docs.sparkSession, "language-model")
    with staged(_word_counts(docs, text), "word-counts") as counts:
        total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("count").alias("vocabulary")).first()
        ranked = number_rows(counts.withColumn("rare", -F.col("count")), ["rare", "key"], "word-ranks")
        words = stored(ranked.select("key", (F.col("position") + FIRST_ID).alias("id"), "count"), "words", WORDS)
    bits = max(0, (total["tokens"] // PART_TOKENS).bit_length())

    def count_down(sent: DataFrame, size: int) -> tuple[list[list[float]], np.ndarray]:
        """Store groups of ``size`` words and less.  Returns their discounts and what is known of all words together."""
        with staged(_store_groups(sent, folder, size, bits), f"groups-{size}") as shorter:
            seen = shorter.agg(*[F.coalesce(F.sum(F.col("seen")[i]), F.lit(0)) for i in range(4)]).first()
            less = discounts(dict(enumerate(seen, 1)))
            if size > 1:
                found, whole = count_down(shorter, size - 1)
                return [*found, less], whole
            return [less], sum((_unpacked(row.groups)[:, 0] for row in shorter.select("groups").toLocalIterator()), np.zeros(VALUES, np.uint64))

    found, whole = count_down(_counted(docs, text, words, order, bits), order)
    return Model(folder, words, bits, total["tokens"], total["vocabulary"], tuple(whole.tolist()), tuple(map(tuple, found)))


class _Part:
    """One part of the groups of some size."""

    def __init__(self, model: Model, size: int, part: int):
        store, path = _part_file(model.folder, size, part)
        self.rows = np.zeros((size + VALUES, 0), np.uint64)
        if store.get_file_info(path).is_file:
            with store.open_input_stream(path) as source:
                self.rows = _unpacked_groups(source.read())
        keys = _keys(self.rows[:size])
        order = _sorted(keys)
        self.keys, self.values = keys[order], self.rows[size:, order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of groups by their keys; 0 for groups that aren't there."""
        if not len(self.keys):
            return np.zeros((len(self.values), len(keys)), np.uint64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[:, at], np.uint64(0))


def _chances(model: Model, counts: Sequence[np.ndarray], contexts: Sequence[np.ndarray]) -> np.ndarray:
    """Probabilities of words from the counts of the groups they end, by size, and what is known of the words before them."""
    chance = np.full(len(counts[0]), 1 / (model.vocabulary + 1))
    for count, (follows, *often), less in zip(counts, contexts, model.discounts):
        taken = np.array([0.0, *less])[np.minimum(count, 3).astype(np.int64)]
        left = sum(n * one for n, one in zip(often, less))
        chance = np.where(follows > 0, (count - taken + left * chance) / np.maximum(follows, 1), chance)
    return chance


def probabilities(model: Model, words: np.ndarray, *before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every word after those before it, and the words' own training counts, by the words' hashes.

    ``before`` holds the words one before, two before and so on; start marks stand for those not given.
    This reads all parts that the words need; ``score`` is for many texts.
    """
    before = [*before, *[np.full(len(words), START)] * (model.order - 1 - len(before))]
    known = [find_each(opened(*model.words), w) for w in (*before[::-1], words)]
    groups = np.stack([np.where(w == START, START_ID, k["id"]).astype(np.uint64) for w, k in zip((*before[::-1], words), known)])

    def find(ids: np.ndarray) -> np.ndarray:
        keys, at = np.unique(_keys(ids), return_inverse=True)
        return np.concatenate([_Part(model, len(ids), part).find(keys[rows]) for part, rows in _by_part(keys, model.bits)], axis=1)[:, at]

    whole = np.repeat(np.array(model.whole, np.uint64)[:, None], len(words), axis=1)
    sizes = range(1, model.order + 1)
    return _chances(model, [find(groups[-size:])[0] for size in sizes],
                    [(find(groups[-size:-1]) if size > 1 else whole)[1:] for size in sizes]), known[-1]["count"]


def _questions(docs: DataFrame, model: Model, key: str, text: str) -> DataFrame:
    """The distinct groups of each chunk of texts for the parts that know them, and (``size`` 0) the chunk's words and documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, ids, count, first in _numbered(batch, 1, model.words):
                alone = np.where(ids == START_ID, 0, np.log10((count + 1) / (model.tokens + model.vocabulary + 1)))
                docs = pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(np.diff(np.append(first, len(ids))) - 1), pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                     pa.array(np.add.reduceat(alone, first))], names=[key, "n_tokens", "n_known", "base_score"])
                with pa.ipc.new_stream(out := pa.BufferOutputStream(), docs.schema) as stream:
                    stream.write_batch(docs)
                asked, groups = [(0, chunk, _packed(ids[None]), out.getvalue().to_pybytes())], _groups(ids, model.order)
                for size in range(1, model.order + 1):
                    keys, at, _ = _distinct(_keys(groups[-size:]))
                    asked += [(size, part, _packed(groups[-size:, at[found]]), None) for part, found in _by_part(keys, model.bits)]
                sizes, parts, sent, about = zip(*asked)
                yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(asked)), pa.array(sizes, pa.int32()), pa.array(parts, pa.int64()),
                                                  pa.array(sent, pa.binary()), pa.array(about, pa.binary())], names=["chunk", "size", "part", "groups", "docs"])
                chunk += 1

    return map_batches(docs.select(key, text), run, ASKED)


def _answers(asked: DataFrame, model: Model) -> DataFrame:
    """The questions with the groups' values in place of the groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = known = None
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                size, part = one["size"][0].as_py(), one["part"][0].as_py()
                if size:
                    if place != (size, part):
                        place, known = (size, part), None  # frees the part before
                        known = _Part(model, size, part)
                    values = _packed(known.find(_keys(_unpacked(one["groups"][0].as_py()))))
                    one = one.set_column(3, "groups", pa.array([values], pa.binary()))
                yield one

    return map_batches(_dealt(asked, ["size", "part"]), run, ASKED)


def _scores(answers: DataFrame, model: Model, key: str, kind: str) -> DataFrame:
    """The documents' scores from the answers to their chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch[c].to_pylist() for c in ("chunk", "size", "groups", "docs")]))
        for _, same in groupby(rows, lambda row: row[0]):
            _, _, words, about = next(same)
            ids = _unpacked(words)[0]
            groups, first = _groups(ids, model.order), np.flatnonzero(ids == START_ID)
            counts, contexts = [], [np.array(model.whole[1:], np.uint64)[:, None]]
            for size, found in groupby(same, lambda row: row[1]):
                _, _, at = _distinct(_keys(groups[-size:]))
                values = np.concatenate([_unpacked(data) for _, _, data, _ in found], axis=1)
                counts.append(values[0][at])
                if size < model.order:
                    contexts.append(values[1:, np.roll(at, 1)])
            chance = np.where(ids == START_ID, 1.0, _chances(model, counts, contexts))
            docs = pa.ipc.open_stream(about).read_next_batch()
            yield docs.append_column("score", pa.array(np.add.reduceat(np.log10(chance), first)))

    return map_batches(_dealt(answers, ["chunk"], "size", "part"), run, f"{key} {kind},n_tokens bigint,n_known bigint,base_score double,score double")


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's log10 probability, its tokens, and the same by word counts alone (add-one).

    The documents are scored in ``SLICES`` goes, so that the groups of only some lie on disk at any time.
    """
    kind, mine = docs.schema[key].dataType.simpleString(), F.pmod(F.xxhash64(key), F.lit(SLICES))
    return reduce(DataFrame.unionAll, [
        stage(_scores(_answers(_questions(docs.filter(mine == i), model, key, text), model), model, key, kind), f"scores-{i}")
        for i in range(SLICES)])


def perplexity(total: Column, n_tokens: Column) -> Column:
    """Perplexity from a log10 probability and the number of tokens."""
    return F.pow(F.lit(10.0), -total / n_tokens)
