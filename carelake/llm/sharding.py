"""Cut a corpus into shards of nearly equal size without splitting groups of equal texts.

Groups are ordered by their smallest document id, and each shard takes a run of
consecutive groups.  The largest shard is as small as such a cut allows: a search
finds the smallest capacity for which filling shards greedily, each as far as it
goes, needs no more than the wanted number.

The group sizes stay in Spark as a table of running totals.  One pass over it moves
many candidate capacities on by one shard, so the search narrows by the number of
candidates per round rather than by halves, and only one number per candidate
reaches the driver.

Defined results: a null text counts as empty, and equals other empty texts.  Every
row is placed, repeated ids included.  With fewer groups than shards, some shards
stay empty.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.staging import number_rows, stage

CANDIDATES = 48


def _greedy(starts: DataFrame, total: int, shards: int, capacities: list[int]) -> dict[int, list[int]]:
    """For each feasible capacity, where its shards begin, in running bytes."""
    cuts = {c: [0] for c in capacities}
    for _ in range(shards):
        open_ = {c: at for c, at in cuts.items() if at[-1] + c < total}
        if not open_ or len(next(iter(cuts.values()))) > shards:
            break
        low, high = min(at[-1] for at in open_.values()), max(at[-1] + c for c, at in open_.items())
        found = starts.filter(F.col("start").between(low, high)).agg(*[
            F.max(F.when(F.col("start") <= at[-1] + c, F.col("start"))).alias(str(c)) for c, at in open_.items()]).first()
        for c in open_:
            cuts[c].append(found[str(c)])
    return {c: at for c, at in cuts.items() if at[-1] + c >= total and len(at) <= shards}


def smallest_capacity(starts: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """Where the shards of the smallest feasible capacity begin.

    ``starts`` holds the running bytes before each group.  A capacity of an even share plus
    the largest group always suffices, which bounds the search.
    """
    low = max(-(-total // shards), largest)
    high, best = low + largest, None
    while best is None or low < high:
        step = max(1, (high - low) // CANDIDATES)
        tried = sorted({*range(low, high, step), high})
        feasible = _greedy(starts, total, shards, tried)
        smallest = min(feasible)
        best, high = feasible[smallest], smallest
        low = max([c + 1 for c in tried if c < smallest], default=smallest)
    return best


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's size, text checksum, shard and slot, gapless from 0 in its shard."""
    body = F.coalesce(docs[text], F.lit(""))
    sized = docs.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.xxhash64(body).alias("_h1"), F.xxhash64(F.lit("group"), body).alias("_h2"))
    groups = sized.groupBy("_h1", "_h2").agg(F.min(key).alias("group_id"))
    placed = stage(number_rows(sized.join(groups, ["_h1", "_h2"]).drop("_h1", "_h2"), ["group_id", key], "shard-order",
                               {"before": "size"}), "shard-positions")
    starts = stage(placed.groupBy("group_id").agg(F.min("before").alias("start"), F.sum("size").alias("size"))
                   .select("start", "size").repartitionByRange("start").sortWithinPartitions("start"), "group-starts")
    whole = starts.agg(F.sum("size").alias("total"), F.max("size").alias("largest")).first()
    cuts = smallest_capacity(starts, whole["total"], whole["largest"], shards) if whole["total"] else [0]
    shard = sum([(F.col("before") >= cut).cast("int") for cut in cuts[1:]], F.lit(0))
    placed = placed.withColumn("shard", shard)
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        key, "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"), "group_id")
