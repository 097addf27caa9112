"""Keep a stored warehouse and its three views current with deliveries of changed rows.

A delivery holds, per raw table, the rows that were withdrawn and those that were added; a
corrected row is in both.  It is cleaned like any load and applied to the parts of the tables that
it touches: months of the facts, and a share of the patients.  The views are refreshed likewise.
Claims are looked up again in changed months, and where a changed patient has claims; departments
are summed again for changed months; and the overview is computed again for changed patients only.

Tables, rejects and views of a delivery come into force together as one version.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.config import DEFAULT_CONFIG, PipelineConfig
from carelake.operators import views
from carelake.operators.changes import CHANGE, apply_changes, compare_states
from carelake.operators.cleaning import CLEANERS, gates_for
from carelake.operators.quality import GateError, enforce_gates
from carelake.operators.warehouse import WAREHOUSE, WAREHOUSE_ORDER, conform, loaded_rows, month_part, part_of, patient_part, rejected_rows
from carelake.operators.windowing import apply_window
from carelake.plans.view_jobs import CONTROL_AMOUNTS
from carelake.plans.warehouse_jobs import load_tables, load_time, rejects
from carelake.session import ensure_utc
from carelake.sources import versions
from carelake.sources.raw import FACTS
from carelake.sources.sinks import write_tables
from carelake.sources.versions import PART, WHOLE, Version

VIEW_KEYS = {"vw_ClaimsSummary": ["ClaimId"], "vw_PatientOverview": ["PATIENT_ID"],
             "vw_DepartmentalPerformance": ["DEPARTMENT_ID", "ServiceYear", "ServiceMonth"]}
# The patient column of the tables that the overview is made from.
PATIENT_COLUMNS = {"Patients": "Id", "Encounters": "PATIENT_ID", "Conditions": "PATIENT_ID"}


def _view_part(view: str) -> Column:
    return {"vw_ClaimsSummary": month_part("SERVICEDATE"), "vw_PatientOverview": patient_part("PATIENT_ID"),
            "vw_DepartmentalPerformance": month_part("YearMonth")}[view]


def _cleaned(raw: DataFrame, name: str, config: PipelineConfig) -> DataFrame:
    rows = CLEANERS[name](raw, config)
    return apply_window(rows, name, config) if name in FACTS else rows


def _add_views(spark: SparkSession, version: Version, tables: dict[str, DataFrame], base: Version | None = None,
               replaced: Mapping[str, set[str]] | None = None) -> Version:
    """Write views, or the parts of them that are replaced, into a version."""
    write_tables([(versions.parted(df, _view_part(name)), f"{version.folder}/{name}", "parquet", [PART]) for name, df in tables.items()])
    return versions.assembled(spark, version, {name: df.schema for name, df in tables.items()}, base, replaced)


def store_warehouse(spark: SparkSession, raw_tables: Mapping[str, DataFrame], root: str, config: PipelineConfig = DEFAULT_CONFIG) -> Version:
    """Load the raw tables of the warehouse in full, and publish the five tables with their three views as one version."""
    ensure_utc(spark)
    enforce_gates([(CLEANERS[n](raw, config), gates_for(n, config)) for n, raw in raw_tables.items() if gates_for(n, config)])
    sources = {name: _cleaned(raw_tables[WAREHOUSE[name].source], WAREHOUSE[name].source, config) for name in WAREHOUSE_ORDER}
    version, _ = load_tables(spark, sources, root, publish=False)
    t = {name: version.read(spark, name) for name in WAREHOUSE_ORDER}
    version = _add_views(spark, version, {
        "vw_ClaimsSummary": views.claims_summary(t["Claims"], t["Patients"], config.as_of),
        "vw_PatientOverview": views.patient_overview(t["Patients"], t["Encounters"], t["Conditions"], config.as_of),
        "vw_DepartmentalPerformance": views.department_performance(t["Encounters"], t["Claims"])})
    return versions.publish(spark, version)


def _stored_changes(spark: SparkSession, version: Version, delivery: Mapping[str, tuple[DataFrame, DataFrame]],
                    config: PipelineConfig) -> dict[str, DataFrame]:
    """The delivery as rows of the warehouse tables, written once: ``_change`` says whether a row comes or goes."""
    stamp, tasks = load_time(), []
    for name in (n for n in WAREHOUSE_ORDER if WAREHOUSE[n].source in delivery):
        gone, new = (conform(_cleaned(raw, WAREHOUSE[name].source, config), WAREHOUSE[name], stamp).withColumn(CHANGE, F.lit(sign))
                     for raw, sign in zip(delivery[WAREHOUSE[name].source], (-1, 1)))
        tasks.append((gone.unionByName(new), f"{version.folder}/changes/{name}", "parquet", None))
    write_tables(tasks)
    return {path.rsplit("/", 1)[1]: spark.read.schema(df.schema).parquet(path) for df, path, _, _ in tasks}


def _check_new_keys(spark: SparkSession, base: Version, changes: Mapping[str, DataFrame]) -> None:
    """An added row's key must be new, or its old row be withdrawn."""
    twice = []
    for name, rows in changes.items():
        if key := WAREHOUSE[name].key:
            counts = loaded_rows(rows).groupBy(key).agg(F.sum(CHANGE).alias("n")).filter("n > 0")
            twice.append(base.read(spark, name).join(counts, key, "left_semi").agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n"))
    failed = reduce(DataFrame.union, twice).filter("n > 0").collect() if twice else []
    if failed:
        raise GateError([(r["name"], "key_unique", int(r["n"])) for r in failed])


def _names(parts: DataFrame) -> set[str]:
    """Part names: at most one per month, or one per share of the patients."""
    return {r[0] for r in parts.distinct().collect()}


def update_warehouse(spark: SparkSession, root: str, delivery: Mapping[str, tuple[DataFrame, DataFrame]], name: str,
                     config: PipelineConfig = DEFAULT_CONFIG) -> Version:
    """Apply a delivery, ``{raw table: (withdrawn rows, added rows)}``, to the warehouse that ``store_warehouse`` published.

    A delivery is known by its name and applied once.  Added rows must pass the gates of a full load.
    """
    ensure_utc(spark)
    base = versions.latest(spark, root)
    if base is None:
        raise ValueError(f"no warehouse was loaded into {root}")
    if name in base.deliveries:
        return base
    enforce_gates([(CLEANERS[n](new, config), gates_for(n, config)) for n, (_, new) in delivery.items() if gates_for(n, config)])
    version = versions.following(root, base)
    changes = _stored_changes(spark, version, delivery, config)
    _check_new_keys(spark, base, changes)

    tasks, replaced = [], {}
    for table, rows in changes.items():
        good = loaded_rows(rows)
        replaced[table] = _names(good.select(part_of(table)))
        now = apply_changes(base.read(spark, table, replaced[table]), good)
        tasks.append((versions.parted(now, part_of(table)), f"{version.folder}/{table}", "parquet", [PART]))
        bad = rejected_rows(rows, WAREHOUSE[table], [CHANGE])
        if not bad.isEmpty():
            replaced[rejects(table)] = {WHOLE}
            tasks.append((apply_changes(base.read(spark, rejects(table)), bad), f"{version.folder}/{rejects(table)}/{PART}={WHOLE}", "parquet", None))
    write_tables(tasks)
    stored = {t: base.schemas[t] for name in WAREHOUSE_ORDER for t in (name, rejects(name))}
    version = versions.assembled(spark, version, stored, base, replaced)
    return versions.publish(spark, _refreshed_views(spark, base, version, changes, replaced, config), name)


def _refreshed_views(spark: SparkSession, base: Version, version: Version, changes: Mapping[str, DataFrame],
                     replaced: Mapping[str, set[str]], config: PipelineConfig) -> Version:
    """The views of a version whose tables are written, made from those of ``base`` where nothing changed."""
    def ids(tables: list[str]) -> DataFrame:
        seen = [loaded_rows(changes[t]).select(F.col(PATIENT_COLUMNS[t]).alias("_changed")) for t in tables if t in changes]
        return reduce(DataFrame.union, seen).distinct() if seen else spark.createDataFrame([], "_changed string")

    def of(table: str, changed: DataFrame) -> DataFrame:
        rows = version.read(spark, table)
        return rows.join(changed, rows[PATIENT_COLUMNS.get(table, "PATIENT_ID")] == F.col("_changed"), "left_semi")

    claims = replaced.get("Claims", set())
    months = claims | replaced.get("Encounters", set())
    if "Patients" in changes:
        claims = claims | _names(of("Claims", ids(["Patients"])).select(part_of("Claims")))
    changed = ids(list(PATIENT_COLUMNS))
    patients = _names(changed.select(patient_part("_changed")))
    old = base.read(spark, "vw_PatientOverview", patients)
    fresh = views.patient_overview(of("Patients", changed), of("Encounters", changed), of("Conditions", changed), config.as_of)
    return _add_views(spark, version, {
        "vw_ClaimsSummary": views.claims_summary(version.read(spark, "Claims", claims), version.read(spark, "Patients"), config.as_of),
        "vw_PatientOverview": old.join(changed, old["PATIENT_ID"] == F.col("_changed"), "left_anti").unionByName(fresh),
        "vw_DepartmentalPerformance": views.department_performance(version.read(spark, "Encounters", months), version.read(spark, "Claims", months)),
    }, base, {"vw_ClaimsSummary": claims, "vw_PatientOverview": patients, "vw_DepartmentalPerformance": months})


def view_changes(spark: SparkSession, before: Version, after: Version) -> DataFrame:
    """Per view: its rows and control total, and how many rows came, went and changed between two versions.

    Only parts that the versions don't share are compared.
    """
    reports = []
    for view, keys in VIEW_KEYS.items():
        old, new = before.parts[view], after.parts[view]
        differ = {p for p in old.keys() | new.keys() if old.get(p) != new.get(p)}
        total = after.read(spark, view).agg(F.count(F.lit(1)).alias("rows"), F.sum(CONTROL_AMOUNTS[view]).cast("decimal(25,2)").alias("control_total"))
        counts = compare_states(before.read(spark, view, differ), after.read(spark, view, differ), keys)
        # Both sides are one row.
        reports.append(total.crossJoin(counts).select(F.lit(view).alias("view_name"), "rows", "rows_added", "rows_removed", "rows_changed", "control_total"))
    return reduce(DataFrame.unionByName, reports)
