"""Pack tokenized documents into training sequences of equal length with little padding.

Every document becomes its token ids and a closing id.  Documents longer than a
sequence are cut into full windows first; each full window is a sequence.  The
remainders are dealt to tasks and packed there by best-fit decreasing: longest
first, each into the open sequence that it fills most tightly.  A segment tree over
the possible free lengths finds that sequence in logarithmic time.

Tokenizing works on the distinct stretches between white space, each encoded once
and remembered by the worker, since the tokenizer never merges across the start of
white space.  New stretches are encoded many at a time, as one text.

Defined results: null and empty texts consist of the closing id.  Equal rows are
packed like any others.  No id is lost, repeated or reordered within its piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm.blocks import SPACE, Block, blocks
from carelake.llm.workers import map_batches

REMEMBERED = 1_000_000
TOGETHER = 64


class CachedTokenizer:
    """A byte-level tokenizer that encodes every distinct stretch of text once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)  # bytes of text in a token
        self.width[list(vocabulary.values())] = list(map(len, vocabulary))
        self.forget()

    def forget(self) -> None:
        self.known, self.where, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a block's texts in a row, and where each text's ids begin."""
        data, bounds = block.data, block.bounds
        space = SPACE[data]
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        # White space beyond ASCII may continue a run, so nothing is cut after letters of its lead bytes.
        starts[2:] &= data[:-2] != 0xC2
        starts[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(data))
        unique, first, which = np.unique(block.hashes(False, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, unique)
        new = np.append(self.known, np.uint64(0))[place] != unique
        new[place == len(self.known)] = True
        if new.any():
            begin, end = starts[first[new]], ends[first[new]]
            raw = data.tobytes()
            # What begins with white space and isn't the end of its text has letters before and white space after it.
            last = np.zeros(len(data) + 1, bool)
            last[bounds] = True
            self._learn(unique[new], place[new], [raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], space[begin] & ~last[end])
            place = np.searchsorted(self.known, unique)
        lengths, where = self.length[place][which], self.where[place][which]
        after = np.cumsum(lengths)
        total = int(after[-1]) if len(after) else 0
        ids = self.ids[np.arange(total) + np.repeat(where - (after - lengths), lengths)]
        per_text = np.append(0, after)[np.searchsorted(starts, bounds)]
        if len(self.known) > REMEMBERED:
            self.forget()
        return ids, per_text

    def _learn(self, hashes: np.ndarray, place: np.ndarray, stretches: list[bytes], inner: np.ndarray) -> None:
        """Remember the ids of new stretches at their places among the known ones; ``inner`` ones may be encoded as one text."""
        length, where = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        for which, encode in ((np.flatnonzero(inner), self._together), (np.flatnonzero(~inner), self._each)):
            ids, length[which] = encode([stretches[i] for i in which.tolist()])
            where[which] = len(self.ids) + np.cumsum(length[which]) - length[which]
            self.ids = np.concatenate([self.ids, ids])
        self.known, self.where, self.length = (
            np.insert(old, place, new) for old, new in ((self.known, hashes), (self.where, where), (self.length, length)))

    def _each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        coded = [e.ids for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(coded), np.uint32), np.fromiter(map(len, coded), np.int64, len(coded))

    def _together(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for stretches that may follow each other.  Their tokens are told apart by the bytes that each token stands for."""
        ids, _ = self._each([b"".join(stretches[i:i + TOGETHER]) for i in range(0, len(stretches), TOGETHER)])
        reached = np.append(0, np.cumsum(self.width[ids]))
        ends = np.cumsum(np.fromiter(map(len, stretches), np.int64, len(stretches)))
        tokens = np.minimum(np.searchsorted(reached, ends), len(ids))
        if reached[-1] != (ends[-1] if len(ends) else 0) or (reached[tokens] != ends).any():
            return self._each(stretches)  # a tokenizer that changes the text, or whose tokens cross white space
        return ids, np.diff(tokens, prepend=0)


@lru_cache(maxsize=2)
def cached_tokenizer(definition: str) -> CachedTokenizer:
    """One tokenizer per worker process, so what it has learned serves later tasks too."""
    return CachedTokenizer(definition)


def tokenized_pieces(docs: DataFrame, definition: str, size: int, end_id: int, with_ids: bool,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens as pieces of at most ``size``, all but the last of a document full."""
    names = [key, "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = cached_tokenizer(definition)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, first = tokenizer.encode(block)
                n_docs = len(first) - 1
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                first = first + np.arange(n_docs + 1)
                tokens = np.diff(first)
                cuts = -(-tokens // size)
                doc = np.repeat(np.arange(n_docs), cuts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * size
                length = np.minimum(size, tokens[doc] - start)
                at = first[doc] + start
                parts = [ids[a:b] for a, b in zip(at.tolist(), (at + length).tolist())]
                columns = [batch.column(0).slice(block.rows.start, n_docs).take(pa.array(doc)), pa.array(start), pa.array(length),
                           pa.array([zlib.crc32(p) for p in parts], pa.int64()), pa.array(tokens[doc])]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(ids.view("<i4"))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.select(key).schema.simpleString()[7:-1]
    return map_batches(docs.select(key, text), run,
                       f"{kind},start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint" + ",ids:array<int>" * with_ids)


class OpenSequences:
    """Sequences with room left, found by best fit through a segment tree over their free lengths."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.free: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, sequence: int, free: int) -> None:
        self.free[free].append(sequence)
        node = self.leaves + free
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence whose free length is smallest among those of at least ``length``; it is removed."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        free = node - self.leaves
        sequence = self.free[free].pop()
        if not self.free[free]:
            self.any[node] = 0
            while node > 1 and not (self.any[node] or self.any[node ^ 1]):
                node >>= 1
                self.any[node] = 0
        return sequence, free


def pack(docs: DataFrame, definition: str, size: int = 1024, end_id: int = 0, with_ids: bool = True,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents with the sequence that holds each and the offset there.

    ``definition`` is a tokenizer's JSON.  ``with_ids`` adds the token ids themselves.
    """
    pieces = tokenized_pieces(docs, definition, size, end_id, with_ids, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, open_ = TaskContext.get().partitionId() << 32, OpenSequences(size)
        for batch in batches:
            where, offsets = [], []
            for length in batch.column("length").to_pylist():
                found = open_.take(length)
                if found is None:
                    found = sequence, size
                    sequence += 1
                where.append(found[0])
                offsets.append(size - found[1])
                if found[1] > length:
                    open_.put(found[0], found[1] - length)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(where, pa.int64()), pa.array(offsets, pa.int64())],
                                             names=[*batch.schema.names, "sequence_id", "offset"])

    # Dealt by what a piece is, not by its task, so a task that runs again packs alike.
    dealt = pieces.repartition(F.xxhash64(key, "start", "ids_crc32")).sortWithinPartitions(
        F.desc("length"), key, "start", "ids_crc32")
    return map_batches(dealt, run, pieces.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint")
