"""Warehouse jobs: load, rejects, reconciliation, audit and key checks.

The warehouse holds all cleaned patients and the windowed encounters,
conditions, procedures (v1) and claims.  ``load_warehouse`` publishes the five
typed tables and their rejects as one version, and the audit reads what was written.
The views read a written warehouse when they are given its folder, and else the
same rows computed lazily, which lets Catalyst prune every scan to the columns
a view reads.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import time
from collections.abc import Callable, Iterator, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.config import DEFAULT_CONFIG, PipelineConfig
from carelake.operators import audit as audit_ops
from carelake.operators.cleaning import gates_for
from carelake.operators.conversion import conversion_errors
from carelake.operators.quality import enforce_gates
from carelake.operators.warehouse import (
    WAREHOUSE,
    WAREHOUSE_ORDER,
    conform,
    loaded_rows,
    part_of,
    reject_reasons,
    rejected_rows,
)
from carelake.plans.common import cleaned, raw, windowed
from carelake.session import ensure_utc, output_root
from carelake.sources import versions
from carelake.sources.raw import FACTS, RAW_TABLES
from carelake.sources.sinks import observe, write_tables


log = logging.getLogger("carelake")


def load_time() -> dt.datetime:
    """The stamp of rows loaded now."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class LazyTables(Mapping):
    """Tables built on first access, so a report only plans the tables it reads."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def _source(spark: SparkSession, source_dir: str, name: str, config: PipelineConfig) -> DataFrame:
    src = WAREHOUSE[name].source
    if src in FACTS:
        return windowed(spark, source_dir, src, config)
    return cleaned(spark, source_dir, src, config)


def warehouse_sources(spark: SparkSession, source_dir: str,
                      config: PipelineConfig = DEFAULT_CONFIG) -> Mapping[str, DataFrame]:
    """Cleaned patients and the four windowed facts, keyed by warehouse table."""
    return LazyTables({name: (lambda n=name: _source(spark, source_dir, n, config)) for name in WAREHOUSE_ORDER})


def warehouse_tables(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                     loaded_at: dt.datetime | None = None, warehouse_dir: str | None = None) -> Mapping[str, DataFrame]:
    """The tables stored in ``warehouse_dir``, or without it the rows a load would store, as lazy DataFrames."""
    if warehouse_dir:
        version = versions.latest(spark, warehouse_dir)
        if version is None:
            raise ValueError(f"no warehouse was loaded into {warehouse_dir}")
        return stored_tables(spark, version)
    stamp = loaded_at or load_time()
    return LazyTables({
        name: (lambda n=name: loaded_rows(conform(_source(spark, source_dir, n, config), WAREHOUSE[n], stamp)))
        for name in WAREHOUSE_ORDER})


def stored_tables(spark: SparkSession, version: versions.Version) -> Mapping[str, DataFrame]:
    """The five tables of one version."""
    ensure_utc(spark)
    return LazyTables({name: (lambda n=name: version.read(spark, n)) for name in WAREHOUSE_ORDER})


def warehouse_path(spark: SparkSession, source_dir: str, out_dir: str | None = None, config: PipelineConfig = DEFAULT_CONFIG) -> str:
    """Where ``load_warehouse`` keeps the tables of a source; other settings give another warehouse."""
    settings = "" if config == DEFAULT_CONFIG else "-" + hashlib.sha1(repr(config).encode()).hexdigest()[:8]
    return f"{output_root(spark, out_dir, source_dir)}/warehouse{settings}"


def stored_warehouse(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                     warehouse_dir: str | None = None) -> Mapping[str, DataFrame]:
    """The tables stored in ``warehouse_dir``, or without it the source's own warehouse, which is loaded first if it never was."""
    root = warehouse_dir or warehouse_path(spark, source_dir, config=config)
    if not warehouse_dir and versions.latest(spark, root) is None:
        _load(spark, source_dir, None, config)
    return warehouse_tables(spark, source_dir, config, warehouse_dir=root)


def _gate_sources(spark, source_dir, config):
    """Nothing is loaded unless every raw table passes its gates."""
    specs = {n: gates_for(n, config) for n in RAW_TABLES}
    enforce_gates([(cleaned(spark, source_dir, n, config), spec) for n, spec in specs.items() if spec is not None])


def _load(spark: SparkSession, source_dir: str, out_dir: str | None, config: PipelineConfig,
          write_loaded: bool = True) -> tuple[versions.Version, list[tuple]]:
    ensure_utc(spark)
    _gate_sources(spark, source_dir, config)
    return load_tables(spark, warehouse_sources(spark, source_dir, config), warehouse_path(spark, source_dir, out_dir, config), write_loaded)


def rejects(name: str) -> str:
    """The stored table of the rows that a warehouse table rejected."""
    return f"{name}_rejects"


def load_tables(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, write_loaded: bool = True,
                publish: bool = True) -> tuple[versions.Version, list[tuple]]:
    """Write warehouse tables and rejects from sources that passed their gates, as one version.

    Returns the version, and rows read, loaded and rejected per table.  Rejects alone are no version to publish.
    """
    stamp, version = load_time(), versions.following(root, versions.latest(spark, root))
    tasks, seen, kept, schemas = [], [], [], {}
    for name, src in sources.items():
        spec = WAREHOUSE[name]
        rows = conform(src, spec, stamp)
        if write_loaded:  # written in two parts, parsed once
            kept.append(rows.persist(StorageLevel.DISK_ONLY))
        conformed, obs = observe(rows, {"read": F.count(F.lit(1))})
        seen.append((name, obs))
        bad, good = rejected_rows(conformed, spec), loaded_rows(rows)
        schemas |= {rejects(name): bad.schema, name: good.schema}
        tasks.append((bad, f"{version.folder}/{rejects(name)}/{versions.PART}={versions.WHOLE}", "parquet", None))
        if write_loaded:
            tasks.append((versions.parted(good, part_of(name)), f"{version.folder}/{name}", "parquet", [versions.PART]))
    try:
        written = iter(write_tables(tasks))
    finally:
        for rows in kept:
            rows.unpersist()
    counts = []
    for name, obs in seen:
        rejected = int(next(written)["rows"])
        loaded = int(next(written)["rows"]) if write_loaded else None
        read = int(obs.get["read"])
        counts.append((name, read, loaded if loaded is not None else read - rejected, rejected))
    version = versions.assembled(spark, version, schemas)
    return versions.publish(spark, version) if write_loaded and publish else version, counts


def load_warehouse(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                   config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load the five typed warehouse tables, diverting bad rows, and report counts.

    All tables come into force together as a new version; until then, and if the job stops
    halfway, readers get the version before.  Rejected rows are stored with every reason.
    """
    started = time.perf_counter()
    _, counts = _load(spark, source_dir, out_dir, config)
    log.info("loaded %d rows into %d tables in %.1f s", sum(c[2] for c in counts), len(counts),
             time.perf_counter() - started)
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


def load_rejects(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row the load rejects, once per constraint it breaks."""
    version, _ = _load(spark, source_dir, out_dir, config, write_loaded=False)
    parts = [reject_reasons(version.read(spark, rejects(n))) for n in WAREHOUSE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_conversion_errors(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw cell that its warehouse column's type can't hold, written per table and returned together."""
    root = f"{output_root(spark, out_dir, source_dir)}/conversion_errors"
    write_tables([(conversion_errors(raw(spark, source_dir, WAREHOUSE[n].source), n, WAREHOUSE[n].key), f"{root}/{n}", "parquet", None)
                  for n in WAREHOUSE_ORDER])
    return spark.read.parquet(*[f"{root}/{n}" for n in WAREHOUSE_ORDER])


def reconcile_load(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                   config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Source, loaded and rejected rows per warehouse table, counted independently."""
    version, _ = _load(spark, source_dir, out_dir, config)
    sources = warehouse_sources(spark, source_dir, config)
    parts = []
    for name in WAREHOUSE_ORDER:
        src = sources[name].agg(F.count(F.lit(1)).alias("source_rows"))
        loaded = version.read(spark, name).agg(F.count(F.lit(1)).alias("loaded_rows"))
        rejected = version.read(spark, rejects(name)).agg(F.count(F.lit(1)).alias("rejected_rows"))
        counts = (src.select(F.lit(name).alias("table_name"), "source_rows")
                  .join(loaded.select(F.lit(name).alias("table_name"), "loaded_rows"), "table_name")
                  .join(rejected.select(F.lit(name).alias("table_name"), "rejected_rows"), "table_name"))
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    unexplained = F.col("source_rows") - F.col("loaded_rows") - F.col("rejected_rows")
    return out.select(
        "table_name",
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("loaded_rows").cast("bigint").alias("loaded_rows"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
        unexplained.cast("bigint").alias("unexplained"),
        (unexplained == 0).alias("reconciled"),
    )


def audit_warehouse(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                    warehouse_dir: str | None = None) -> DataFrame:
    """The 18 data-quality checks on the stored warehouse tables, one row per check.

    Reads ``warehouse_dir``, or without it the source's own warehouse.
    """
    return audit_ops.audit(stored_warehouse(spark, source_dir, config, warehouse_dir), load_time())


def audit_summary(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                  warehouse_dir: str | None = None) -> DataFrame:
    """Passed, failed and total checks with one verdict."""
    return audit_ops.audit_summary(audit_warehouse(spark, source_dir, config, warehouse_dir))


def check_keys(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
               warehouse_dir: str | None = None) -> DataFrame:
    """Null keys and unresolved foreign keys in the stored warehouse tables."""
    return audit_ops.check_keys(stored_warehouse(spark, source_dir, config, warehouse_dir))


def orphan_rows(spark: SparkSession, source_dir: str,
                config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Missing parent keys referenced by full-history fact rows, with row counts."""
    names = ["patients", "encounters", "conditions", "procedures", "claims"]
    return audit_ops.orphan_rows({n: cleaned(spark, source_dir, n, config) for n in names})
