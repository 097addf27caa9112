"""Remove lines that repeat an earlier line, exactly or within a few edits.

A line is removed when the same line, or one that differs by a few inserted, deleted
or replaced characters, stands earlier in the corpus (smaller document id, or higher
up in the same document).  One edit is allowed, and in longer lines one for every
``chars_per_edit`` characters of the shorter line.  Lines under ``min_chars`` characters
only go when they repeat exactly, as one edit makes unrelated short lines equal.  Lines
of white space stay.

Equal lines meet by hash.  For those one edit apart, every line would have a variant for each
deleted character; so first each line gets a few keys that leave out a quarter of it.
Lines one edit apart share such a key, and few others do.  Only lines with a partner
emit their deletion variants, equal variants are joined, and the edit distance of what
they propose is verified.  Groups are reduced to their earliest member, so no pairs
are listed within a group.

With more edits the variants would be too many.  But most short stretches of characters are
the same in both lines, and lie at about the same place.  A line's keys are the smallest hashes of its
stretches, each with its place and the line's length; lines within their edits share one with a
probability of over 0.999999.  Equal stretches in other places or in lines of other lengths are no partners.
Groups with the same members count once.  Most repeats are near the earliest line of
one of their groups.  The others are compared with all earlier lines of a group, each pair once.

Texts are never shuffled whole: what is known about lines lies in sorted hash arrays in the shared
folder, and tasks look up the lines of their own documents there.

Defined results: null texts stay null and empty ones empty.  Documents whose lines all
go keep an empty text.  Rows with equal ids count as one document for what is earlier;
rows with a null id keep their lines.  A column named like the count of removed lines is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm.arrays import find_each, opened, stored
from carelake.llm.blocks import Stretches, mix, residues
from carelake.llm.staging import number_rows, stage
from carelake.llm.workers import map_batches

MIN_CHARS = 20
SEGMENTS = 4
CHARS_PER_EDIT = 50
BLOCK_CHARS = 1 << 17
KEYS = 16
PLACES = 250
AT_ONCE = 1 << 16
ROWS_AT_ONCE = 64
SENT_AT_ONCE = 1 << 18
ENTRY = np.dtype([("key", "u4"), ("line", "u8"), ("length", "u2"), ("place", "u1")])
WANTED = (("first", "i8"), ("position", "i8"), ("slots", "i8"))
REPEATS = (("keeper", "i8"), ("state", "u1"))  # state 1: only the keeper's document has the line, 2: none has


@lru_cache(maxsize=1)
def _weights() -> tuple[np.ndarray, ...]:
    """What every character counts in the hashes."""
    return tuple(w.astype(np.uint32) for w in residues(np.arange(0x110000, dtype=np.uint64)))


class Characters:
    """The characters of a text, with hashes of any stretch, joined or with a gap."""

    def __init__(self, text: str):
        self.points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.hashes = Stretches(*[w[self.points] for w in _weights()]).hashes

    def filled(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which stretches hold more than white space."""
        solid = np.append(0, np.cumsum((self.points != 0x20) & ((self.points < 0x09) | (self.points > 0x0D))))
        return solid[ends] > solid[starts]


def _text_blocks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of about ``BLOCK_CHARS`` characters, with the row where each group starts."""
    first, group, size = 0, [], 0
    # Only some texts of a batch are Python strings at any time.
    for row, text in enumerate(text for i in range(0, len(column), ROWS_AT_ONCE) for text in column.slice(i, ROWS_AT_ONCE).to_pylist()):
        group.append(text or "")
        size += len(group[-1])
        if size >= BLOCK_CHARS:
            yield first, group
            first, group, size = row + 1, [], 0
    if group:
        yield first, group


def _lines(texts: list[str]) -> tuple[Characters, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all texts, and for each line its start, end, text number and number in the text."""
    chars = Characters("\n".join(texts))
    ends = np.append(np.flatnonzero(chars.points == 10), len(chars.points))
    starts = np.append(0, ends[:-1] + 1)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    first = np.searchsorted(starts, begins)
    text = np.searchsorted(begins, starts, side="right") - 1
    return chars, starts, ends, text, np.arange(len(starts)) - first[text]


def _quarter_keys(chars: Characters, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Keys without one segment each, cut for the line's own length and as the longer of a pair; two to a number."""
    keys = []
    for longer in (0, 1):
        length = ends - starts - longer
        for i in range(SEGMENTS):
            gap, gap_end = starts + length * i // SEGMENTS, starts + length * (i + 1) // SEGMENTS + longer
            keys.append(chars.hashes(starts, ends, gap, gap_end) ^ (length * SEGMENTS + i).astype(np.uint64))
    halves = [mix(k) >> np.uint64(32) for k in keys]
    return [(a << np.uint64(32) | b).view(np.int64) for a, b in zip(halves[::2], halves[1::2])]


def _distinct_lines(docs: DataFrame, key: str, text: str, min_chars: int, max_chars: int) -> DataFrame:
    """The lines of every document, each once: hash, document, line number, and partner keys if it may have one edit."""
    packed = [f"k{i}" for i in range(SEGMENTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in _text_blocks(batch.column(1)):
                chars, starts, ends, doc, number = _lines(texts)
                hashes = chars.hashes(starts, ends)
                filled = np.flatnonzero(chars.filled(starts, ends))
                _, once = np.unique(mix(hashes[filled] + doc[filled].astype(np.uint64)), return_index=True)
                pick = np.sort(filled[once])
                length = (ends - starts)[pick]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[pick].view(np.int64)), batch.column(0).take(pa.array(doc[pick] + row)), pa.array(number[pick]),
                     *[pa.array(k, mask=(length < min_chars) | (length > max_chars)) for k in _quarter_keys(chars, starts[pick], ends[pick])]], names=["line", "doc", "number", *packed])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text).filter(F.col(key).isNotNull()), run,
                       f"line bigint,doc {kind},number bigint," + ",".join(f"{k} bigint" for k in packed))


def _with_partner(lines: DataFrame) -> DataFrame:
    """The lines that share a partner key with another line, and which of their keys do, as bits in ``slots``."""
    halves = [f(F.col(f"k{i}")) for i in range(SEGMENTS) for f in (lambda k: F.shiftright(k, 32), lambda k: k.bitwiseAND(0xFFFFFFFF))]
    keyed = lines.select("line", F.posexplode(F.array(*halves)).alias("slot", "part"))
    shared = keyed.groupBy("part").agg(F.min("line").alias("low"), F.max("line").alias("high")) \
        .filter("low < high").select("part")
    return keyed.join(shared, "part", "left_semi").groupBy("line").agg(F.bit_or(F.expr("shiftleft(1, slot)")).alias("slots"))


def _fetch(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """What wanted lines (line, doc, position, slots) say, from the document where each stands first."""
    table = stored(wanted.select(F.col("line").alias("key"), F.xxhash64("doc").alias("first"), "position", F.coalesce("slots", F.lit(0)).alias("slots")),
                    "wanted-lines", WANTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for row, texts in _text_blocks(batch.column(1)):
                chars, starts, ends, doc, number = _lines(texts)
                filled = np.flatnonzero(chars.filled(starts, ends))
                lines = chars.hashes(starts[filled], ends[filled])
                found = find_each(opened(*table), lines)
                # Lines that nobody wants have 0, which no document has but by a chance of 2 ** -64.
                hit = np.flatnonzero(found["first"] == own[row + doc[filled]])
                hit = hit[np.unique(found["position"][hit], return_index=True)[1]]
                said = {}
                for i in doc[filled[hit]].tolist():
                    said[i] = said.get(i) or texts[i].split("\n")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["position"][hit]), pa.array(lines[hit].view(np.int64)), pa.array(found["slots"][hit]),
                     pa.array([said[i][n] for i, n in zip(doc[filled[hit]].tolist(), number[filled[hit]].tolist())], pa.string())],
                    names=["place", "line", "slots", "said"])

    named = docs.filter(F.col(key).isNotNull()).select(F.xxhash64(key).alias("doc"), text)
    return map_batches(named, run, "place bigint,line bigint,slots bigint,said string").dropDuplicates(["place"])


def _variants(said: DataFrame) -> DataFrame:
    """Hashes of each line without its i-th character (``at`` = i), and of the whole line (``at`` = -1).

    Only characters in a segment that a shared partner key leaves out can be the edited one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in _text_blocks(batch.column(1)):
                chars = Characters("".join(texts))
                length = np.array([len(t) for t in texts])
                end = np.cumsum(length)
                owner = np.repeat(np.arange(len(texts)), length + 1)
                at = np.arange(len(owner)) - np.repeat(end - length + np.arange(len(texts)), length + 1) - 1
                slots, size, edited = batch.column(2).to_numpy()[row:row + len(texts)][owner], length[owner], at < 0
                for longer in (0, 1):
                    for i in range(SEGMENTS):
                        cut = (size - longer) * i // SEGMENTS, (size - longer) * (i + 1) // SEGMENTS + longer
                        edited |= (slots >> longer * SEGMENTS + i & 1).astype(bool) & (at >= cut[0]) & (at < cut[1])
                owner, at = owner[edited], at[edited]
                start = (end - length)[owner]
                gap = start + np.maximum(at, 0)
                hashes = chars.hashes(start, end[owner], gap, gap + (at >= 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + row)), pa.array(at), pa.array(hashes.view(np.int64))], names=["place", "at", "variant"])

    return map_batches(said.select("place", "said", "slots"), run, "place bigint,at bigint,variant bigint")


def _near_repeats(said: DataFrame) -> DataFrame:
    """Hashes of distinct lines that are one edit away from an earlier line."""
    variants = stage(_variants(said.repartition("place")), "line-variants")
    cut, whole = variants.filter("at >= 0"), variants.filter("at < 0")
    earliest = cut.groupBy("variant", "at").agg(F.min("place").alias("early"), F.max("place").alias("late")) \
        .filter("early < late").drop("late")
    replaced = cut.join(earliest, ["variant", "at"]).filter("early < place").select(F.col("place").alias("late"), "early")
    inserted = cut.select("variant", "place").join(whole.select("variant", F.col("place").alias("other")), "variant") \
        .filter("place != other").select(F.greatest("place", "other").alias("late"), F.least("place", "other").alias("early"))
    pairs = replaced.unionByName(inserted).distinct()
    late = said.select(F.col("place").alias("late"), "line", F.col("said").alias("a"))
    early = said.select(F.col("place").alias("early"), F.col("said").alias("b"))
    return pairs.join(late, "late").join(early, "early").filter(F.levenshtein("a", "b", 1) >= 0).select("line").distinct()


def _stretch_hashes(points: np.ndarray, size: int) -> np.ndarray:
    """A hash of every stretch of ``size`` characters, put together from stretches of 1, 2, 4 ... characters."""
    part, width, whole, done = mix(points.astype(np.uint64) + np.uint64(7)), 1, None, 0
    factor = np.uint64(0x9E3779B97F4A7C15)
    while True:
        if size & width:
            whole = part if whole is None else whole[:len(part) - done] * factor + part[done:]
            done += width
        if done == size:
            return mix(whole)
        part = mix(part[:-width] * factor + part[width:])
        width *= 2


def _keys_of(hashes: np.ndarray, starts: np.ndarray, length: np.ndarray, size: int, places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest ``KEYS`` hashes (40 bits) of every line's stretches, with the line and all places in it, in parts of its length."""
    count = length - size + 1
    line = np.repeat(np.arange(len(starts)), count)
    at = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
    found = line.astype(np.uint64) << np.uint64(48) | hashes[starts[line] + at] >> np.uint64(24) << np.uint64(8) | (at * places // length[line]).astype(np.uint64)
    found.sort()
    found = found[np.append(True, found[1:] != found[:-1])]
    other = np.append(True, found[1:] >> np.uint64(8) != found[:-1] >> np.uint64(8))
    line, nth = (found >> np.uint64(48)).astype(np.int64), np.cumsum(other)
    least = nth - nth[np.searchsorted(line, np.arange(len(starts)))][line] < KEYS
    found = found[least]
    return line[least], found >> np.uint64(8) & np.uint64((1 << 40) - 1), found & np.uint64(255)


def _line_keys(docs: DataFrame, text: str, chars_per_edit: int) -> DataFrame:
    """Keys of every line that allows two edits, as packed ``ENTRY`` rows by the keys' upper bits (``bucket``).

    Keys are hashes of stretches of a third of ``chars_per_edit``.  Lines within their edits differ by one at most
    in ``length``, which counts in steps of one edit per ``chars_per_edit``, and in a shared stretch's ``place``.
    """
    size, places = max(1, chars_per_edit // 3), min(chars_per_edit, PLACES)
    step = 1.001 * np.log1p(1 / places)

    def packed(entries: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        bucket, rows = (np.concatenate(x) for x in zip(*entries))
        order = np.argsort(bucket, kind="stable")
        bucket, rows = bucket[order], rows[order]
        first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        return pa.RecordBatch.from_arrays([pa.array(bucket[first].astype(np.int32)), pa.array(
            [rows[a:b].tobytes() for a, b in zip(first.tolist(), [*first[1:].tolist(), len(rows)])], pa.binary())], names=["bucket", "entries"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, entries, held = set(), [], 0  # a line that many documents hold leaves a task once
        for batch in batches:
            for _, texts in _text_blocks(batch.column(0)):
                chars, starts, ends, _, _ = _lines(texts)
                long = ends - starts >= 2 * chars_per_edit
                lines, once = np.unique(chars.hashes(starts[long], ends[long]), return_index=True)
                new = np.array([line not in seen for line in lines.tolist()], bool)
                lines, starts, length = lines[new], starts[long][once[new]], (ends - starts)[long][once[new]]
                seen.update(lines.tolist())
                hashes = _stretch_hashes(chars.points, size) if len(lines) else None
                for i in range(0, len(lines), AT_ONCE):
                    line, key, place = _keys_of(hashes, starts[i:i + AT_ONCE], length[i:i + AT_ONCE], size, places)
                    rows = np.empty(len(line), ENTRY)
                    rows["key"], rows["line"], rows["place"] = key.astype(np.uint32), lines[i:][line], place
                    rows["length"] = (np.log(length[i:][line]) / step).astype(np.uint16)
                    entries.append((key >> np.uint64(30), rows))
                    held += len(rows)
                if held >= SENT_AT_ONCE:
                    yield packed(entries)
                    entries, held = [], 0
        if held:
            yield packed(entries)

    return map_batches(docs.select(text), run, "bucket int,entries binary")


def _groups(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of lines with a key in common whose places and lengths are next to each other, as (group, line).

    Every line is in the groups of its own and of the next place and length, so neighbours share one.
    """
    rows = rows[np.argsort(rows["key"], kind="stable")]
    same = rows["key"][1:] == rows["key"][:-1]
    rows = rows[np.append(False, same) | np.append(same, False)]
    key, line = rows["key"].astype(np.uint64) << np.uint64(32), np.tile(rows["line"], 4)
    group = np.concatenate([key | (rows["length"].astype(np.uint64) + np.uint64(i)) << np.uint64(9) | rows["place"].astype(np.uint64) + np.uint64(j)
                            for i in (0, 1) for j in (0, 1)])
    order = np.lexsort((line, group))
    group, line = group[order], line[order]
    once = np.append(True, (group[1:] != group[:-1]) | (line[1:] != line[:-1]))[:len(group)]
    group, line = group[once], line[once]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
    size = np.diff(np.append(first, len(group)))
    # A group is named by its members, so that groups of the same ones are one.
    name = np.add.reduceat(mix(line + np.uint64(3)), first) if len(first) else line
    chosen = np.zeros(len(first), bool)
    chosen[np.unique(name, return_index=True)[1]] = True
    member = np.repeat(chosen & (size > 1), size)
    return np.repeat(name, size)[member], line[member]


def _with_far_partner(docs: DataFrame, text: str, chars_per_edit: int) -> DataFrame:
    """The lines that share a key with another line of about their length, and their groups as ``parts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = ((bucket, entries) for batch in batches for bucket, entries in zip(batch.column(0).to_pylist(), batch.column(1)))
        for _, rows in groupby(sent, lambda row: row[0]):
            part, line = _groups(np.frombuffer(b"".join(entries.as_buffer() for _, entries in rows), ENTRY))
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(line.view(np.int64))], names=["part", "line"])

    keyed = _line_keys(docs, text, chars_per_edit).repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(keyed, run, "part bigint,line bigint").groupBy("line").agg(F.array_sort(F.collect_set("part")).alias("parts"))


def _far_repeats(said: DataFrame, chars_per_edit: int) -> DataFrame:
    """Hashes of distinct lines that are within their allowed edits, two or more, of an earlier line."""
    said = said.withColumn("length", F.char_length("said"))
    near = F.expr(f"abs(length - _length) <= least(length, _length) div {chars_per_edit} "
                  f"AND levenshtein(said, _said, cast(least(length, _length) div {chars_per_edit} AS int)) >= 0")

    # First every line and the earliest lines of its groups.  Few bytes can mean much work, so tasks aren't merged.
    tasks = 4 * int(said.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_place = Window.partitionBy("part").orderBy("place")
    parts = stage(said.select("place", F.explode("parts").alias("part")).select(
        "*", F.row_number().over(by_place).alias("nth"), F.first("place").over(by_place).alias("_place")), "key-places")
    earliest = said.select(F.col("place").alias("_place"), F.col("said").alias("_said"), F.col("length").alias("_length"))
    late, early = said.select("place", "line", "said", "length"), parts.filter("nth > 1").select("place", "_place").distinct().join(earliest, "_place")
    found = stage(early.repartition(tasks, "place").join(late.repartition(tasks, "place"), "place").filter(near).select("place", "line").distinct(), "far-repeats")

    # Then whoever is left and the earlier lines between, in the first group that both are in.  The comparison is part of the join,
    # so a line is done at its first match and no pairs are put out.
    left = parts.filter("nth > 2").select("place", "part").join(found, "place", "left_anti")
    between = parts.filter("nth > 1").select("place", "part").join(left.select("part").distinct(), "part", "left_semi")
    late, early = (rows.join(said.select("place", "line", "said", "length", "parts"), "place").repartition(tasks, "part") for rows in (left, between))
    early = early.select(*[F.col(c).alias(f"_{c}") for c in early.columns])
    rest = late.join(early, (F.col("part") == F.col("_part")) & (F.col("_place") < F.col("place"))
                     & (F.array_min(F.array_intersect("parts", "_parts")) == F.col("part")) & near, "left_semi").select("line")
    return found.select("line").union(rest).distinct()


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                   chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Hashes of the lines that several documents hold or that are near an earlier line, with the document that keeps each, if any."""
    first = stage(_distinct_lines(docs, key, text, min_chars, 2 * chars_per_edit).groupBy("line").agg(
        F.min("doc").alias("doc"), F.min_by("number", "doc").alias("number"), F.count(F.lit(1)).alias("documents"),
        *[F.min(f"k{i}").alias(f"k{i}") for i in range(SEGMENTS)]), "distinct-lines")
    far = stage(_with_far_partner(docs.filter(F.col(key).isNotNull()), text, chars_per_edit), "far-partners")
    partners = _with_partner(first.filter("k0 is not null")).join(far.select("line"), "line", "full")
    wanted = number_rows(first.select("line", "doc", "number").join(partners, "line"), ["doc", "number"], "lines-with-partner")
    said = stage(_fetch(docs, wanted, key, text), "near-lines")
    near = _near_repeats(said.filter("slots != 0")).union(_far_repeats(said.join(far, "line"), chars_per_edit)) \
        .distinct().withColumn("near", F.lit(True))
    return first.join(near, "line", "left").filter("near or documents > 1").select(
        "line", F.when(F.col("near").isNull(), F.col("doc")).alias("keeper"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        chars_per_edit: int = CHARS_PER_EDIT, count: str = "n_removed") -> DataFrame:
    """The documents without repeated lines, in their own columns, and ``count``, the number of lines taken out."""
    docs = docs.drop(count)
    table = stored(repeated_lines(docs, key, text, min_chars, chars_per_edit).select(
        F.col("line").alias("key"), F.xxhash64("keeper").alias("keeper"), F.when(F.col("keeper").isNull(), 2).otherwise(1).alias("state")), "repeated-lines", REPEATS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text)
            for row, texts in _text_blocks(batch.column(place)):
                part = batch.slice(row, len(texts))
                named, own = part.column(key).is_valid().to_pylist(), part.column(len(part.schema) - 1).to_numpy()
                bodies, removed = part.column(place).to_pylist(), np.zeros(len(part), np.int64)
                chars, starts, ends, doc, _ = _lines(texts)
                hashes = chars.hashes(starts, ends).view(np.int64)
                first = np.searchsorted(doc, np.arange(len(texts) + 1))
                blank = ~chars.filled(starts, ends)
                known = find_each(opened(*table), hashes.view(np.uint64))
                gone = (known["state"] == 2) | (known["state"] == 1) & (known["keeper"] != own[doc])
                for i in np.flatnonzero(named).tolist():
                    lines = slice(first[i], first[i + 1])
                    stay = np.zeros(lines.stop - lines.start, bool)
                    stay[np.unique(hashes[lines], return_index=True)[1]] = True
                    stay = stay & ~gone[lines] | blank[lines]
                    if not stay.all():
                        said = texts[i].split("\n")
                        bodies[i] = "\n".join([said[j] for j in np.flatnonzero(stay)])
                        removed[i] = len(stay) - stay.sum()
                columns = list(part.columns)
                columns[place], columns[-1] = pa.array(bodies, part.schema.field(place).type), pa.array(removed)
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-1], count])

    schema = ",".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs.withColumn("_own", F.xxhash64(key)), run, f"{schema},`{count}` bigint")
