"""Tables that are published together, one version at a time.

A set of tables lives in one folder, and every version is a folder in it.  A version holds the
parts that it wrote (``<version>/<table>/part=<name>``) and a list of the parts that make up each
table, those taken over from earlier versions included, so a small change rewrites few parts.  The
list is written last and a version without one doesn't count: a job that stops halfway leaves the
version before it in force.  Old versions stay until their owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.sources.paths import folder_names, path_exists

PART = "part"
WHOLE = "all"


@dataclass(frozen=True)
class Version:
    """The parts of every table by name, each with its folder below ``root``, and the deliveries that were applied so far."""

    root: str
    name: str
    schemas: dict[str, StructType] = field(default_factory=dict)
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    deliveries: tuple[str, ...] = ()

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"

    def read(self, spark: SparkSession, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or only some of its parts."""
        held = self.parts[table]
        paths = [f"{self.root}/{held[p]}" for p in sorted(held if parts is None else held.keys() & set(parts))]
        schema = self.schemas[table]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest(spark: SparkSession, root: str) -> Version | None:
    """The newest complete version below a folder."""
    done = [v for v in folder_names(spark, root) if path_exists(spark, f"{root}/{v}/contents/_SUCCESS")]
    if not done:
        return None
    rows = spark.read.parquet(f"{root}/{max(done)}/contents").collect()  # a row per table
    return Version(root, max(done), {r.table: StructType.fromJson(json.loads(r.schema)) for r in rows}, {r.table: dict(r.parts) for r in rows},
                   tuple(rows[0].deliveries))


def following(root: str, base: Version | None) -> Version:
    """A version to be written after ``base``, with nothing in it yet."""
    number = int(base.name.split("-")[0]) + 1 if base else 1
    return Version(root, f"{number:09d}-{uuid.uuid4().hex}", deliveries=base.deliveries if base else ())


def parted(df: DataFrame, part: Column) -> DataFrame:
    """Rows with the part they belong to, dealt out so that each part comes in few files and none is left to one task."""
    return df.withColumn(PART, part).hint("rebalance", PART)


def assembled(spark: SparkSession, version: Version, schemas: Mapping[str, StructType], base: Version | None = None,
              replaced: Mapping[str, Iterable[str]] | None = None) -> Version:
    """``version`` with the tables of ``schemas`` added: the parts it has written, and those of ``base`` that it doesn't replace."""
    parts = {}
    for table in schemas:
        old = base.parts[table] if base else {}
        gone = set((replaced or {}).get(table, ()))
        written = {n.removeprefix(f"{PART}="): f"{version.name}/{table}/{n}" for n in folder_names(spark, f"{version.folder}/{table}")
                   if n.startswith(f"{PART}=")}
        parts[table] = {p: f for p, f in old.items() if p not in gone} | written
    return Version(version.root, version.name, version.schemas | dict(schemas), version.parts | parts, version.deliveries)


def publish(spark: SparkSession, version: Version, delivery: str | None = None) -> Version:
    """Put a version in force."""
    version = Version(version.root, version.name, version.schemas, version.parts, (*version.deliveries, *([delivery] if delivery else [])))
    rows = [(t, version.schemas[t].json(), version.parts[t], list(version.deliveries)) for t in version.schemas]
    spark.createDataFrame(rows, "table string, schema string, parts map<string,string>, deliveries array<string>") \
        .coalesce(1).write.parquet(f"{version.folder}/contents")
    return version
