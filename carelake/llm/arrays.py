"""Sorted hash arrays in the shared folder, memory-mapped by the workers that read them.

A table of 64-bit keys is split by the keys' upper bits into parts, one file each:
the number of rows, the sorted keys, then one array per value column.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.staging import stage, stage_path
from carelake.llm.workers import map_batches

Layout = tuple[tuple[str, str], ...]
PART_ROWS = 1 << 20


def part_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The part that each key belongs to."""
    return keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)


def part_column(key: str, bits: int) -> Column:
    """The same for a column of keys."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def write_part(folder: str, part: int, keys: np.ndarray, columns: list[np.ndarray]) -> None:
    """Write one part; a task that runs again replaces it whole."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{part}")
    store.create_dir(os.path.dirname(path))
    order, passing = np.argsort(keys), f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(passing) as out:
        for array in (np.array([len(keys)], np.int64), keys[order], *[c[order] for c in columns]):
            out.write(array.tobytes())
    store.move(passing, path)


def write_parts(folder: str, bits: int, keys: np.ndarray, columns: list[np.ndarray]) -> None:
    """Write all parts that some sorted keys belong to."""
    part = part_of(keys, bits)
    begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    for a, b in zip(begin, [*begin[1:], len(keys)]):
        write_part(folder, int(part[a]), keys[a:b], [c[a:b] for c in columns])


def store_rows(rows: DataFrame, folder: str, bits: int, layout: Layout) -> None:
    """Write a table of distinct keys (``key``) with the values that the layout names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if got is not None and len(got):
            row = np.argsort(keys := got["key"].to_numpy().view(np.uint64))
            write_parts(folder, bits, keys[row], [got[name].to_numpy()[row].astype(kind) for name, kind in layout])
            yield pa.RecordBatch.from_arrays([pa.array([len(keys)])], names=["rows"])

    map_batches(rows.repartition(part_column("key", bits)), run, "rows bigint").agg(F.sum("rows")).collect()


def stored(rows: DataFrame, name: str, layout: Layout) -> tuple[str, int, Layout]:
    """Distinct keys (``key``) with the layout's values as sorted arrays in a new folder, and what opens them."""
    rows = stage(rows, f"{name}-rows")
    table = stage_path(rows.sparkSession, name), (rows.count() // PART_ROWS).bit_length(), layout
    store_rows(rows, *table)
    return table


class HashTable:
    """Looks up keys in all parts.  Parts on storage that can't be mapped are copied once per worker."""

    def __init__(self, folder: str, bits: int, layout: Layout):
        self.folder, self.bits, self.layout = folder, bits, layout
        self.parts: dict[int, tuple[np.ndarray, dict[str, np.ndarray]]] = {}

    def _part(self, part: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        if part not in self.parts:
            store, path = fs.FileSystem.from_uri(f"{self.folder}/{part}")
            empty = np.zeros(0, np.uint64), {name: np.zeros(0, kind) for name, kind in self.layout}
            self.parts[part] = self._mapped(store, path) if store.get_file_info(path).is_file else empty
        return self.parts[part]

    def _mapped(self, store: fs.FileSystem, path: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        if isinstance(store, fs.LocalFileSystem):
            raw = np.memmap(path, np.uint8, "r")
        else:
            with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
                while chunk := source.read(1 << 24):
                    copy.write(chunk)
                copy.flush()
                raw = np.memmap(copy, np.uint8, "r")
        rows, at = int(raw[:8].view(np.int64)[0]), 8
        arrays = []
        for kind in ["u8", *[kind for _, kind in self.layout]]:
            size = rows * np.dtype(kind).itemsize
            arrays.append(raw[at:at + size].view(kind))
            at += size
        return arrays[0], dict(zip([name for name, _ in self.layout], arrays[1:]))

    def find(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Values of sorted keys; 0 for keys that aren't there."""
        found = {name: np.zeros(len(keys), kind) for name, kind in self.layout}
        edges = np.searchsorted(keys, np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)) if self.bits else []
        for part, (a, b) in enumerate(zip([0, *edges], [*edges, len(keys)])):
            known, values = self._part(part) if b > a else (np.zeros(0), {})
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                hit = known[at] == keys[a:b]
                for name, value in values.items():
                    found[name][a:b] = np.where(hit, value[at], 0)
        return found


@lru_cache(maxsize=2)
def opened(folder: str, bits: int, layout: Layout) -> HashTable:
    """A table, mapped once per worker."""
    return HashTable(folder, bits, layout)


def find_each(table: HashTable, keys: np.ndarray) -> dict[str, np.ndarray]:
    """Values of keys in any order, repeated ones too."""
    unique, at = np.unique(keys, return_inverse=True)
    return {name: value[at] for name, value in table.find(unique).items()}
