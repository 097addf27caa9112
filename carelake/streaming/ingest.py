"""Structured Streaming jobs over raw encounters and ledger lines.

Sources are file streams over the raw tables (a landing folder, or one table
file picked out of a folder by name).  Every query has a checkpoint, so a
restart resumes where it stopped: file sinks commit exactly once, and the
aggregating queries publish their changed rows per micro-batch into a change
log whose batch folder is overwritten on replay, so a replayed batch never
counts twice.  After a run, new changes are merged into a stored table with one
row per key, and only later changes are read again.

State per key is kept without a watermark, because late rows must still
count: per department, day and patient for daily admissions, per claim for
balances and per encounter id for ingest de-duplication.  Each key's state is
small, but keys grow with the data, so it lives in the RocksDB state store, on
disk and not in memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.config import DEFAULT_CONFIG, PipelineConfig
from carelake.functions.clinical import is_admission
from carelake.operators.cleaning import clean_claims_transactions, clean_encounters
from carelake.operators.ledger import last_line_order
from carelake.sources.paths import folder_names, is_dir, path_exists
from carelake.sources.raw import RAW_COLUMNS


def raw_stream(spark: SparkSession, source_dir: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table, every column as text.

    ``<source_dir>/<name>`` or ``<source_dir>/<name>.parquet`` as a folder is
    a landing folder of Parquet files; otherwise the single file
    ``<name>.parquet`` in ``source_dir`` is picked out by name.
    """
    schema = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[name]])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = source_dir.rstrip("/")
    for folder in (f"{base}/{name}", f"{base}/{name}.parquet"):
        if is_dir(spark, folder):
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


# Row rules for ingest, in the order the first broken one is reported.
def ingest_rules() -> list[tuple[str, Column]]:
    return [
        ("id_missing", F.col("Id").isNull()),
        ("start_missing", F.col("START").isNull()),
        ("stop_missing", F.col("STOP").isNull()),
        ("stop_before_start", F.col("STOP") < F.col("START")),
        ("category_unmapped", F.col("ENCOUNTER_CATEGORY").isNull()),
        ("cost_missing_or_negative", F.coalesce(F.col("TOTAL_CLAIM_COST") < 0, F.lit(True))),
        ("coverage_missing_or_negative", F.coalesce(F.col("PAYER_COVERAGE") < 0, F.lit(True))),
    ]


def broken_rule() -> Column:
    expr = None
    for name, test in ingest_rules():
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def split_encounters(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Cleaned encounters split into accepted rows (first row per Id) and quarantined rows."""
    cleaned = clean_encounters(raw, config).withColumn("_broken", broken_rule())
    accepted = cleaned.filter(F.col("_broken").isNull()).drop("_broken").dropDuplicates(["Id"])
    quarantined = cleaned.filter(F.col("_broken").isNotNull()).withColumnRenamed("_broken", "broken_rule")
    return accepted, quarantined


def daily_admissions(cleaned: DataFrame) -> DataFrame:
    """Admissions and cost per UTC admission date, department and patient, so that no key's state grows large."""
    adm = cleaned.filter(is_admission(F.col("ENCOUNTER_CATEGORY")))
    return adm.groupBy(F.to_date("START").alias("admit_date"),
                       F.col("DEPARTMENT_ID").alias("department_id"), F.col("PATIENT_ID").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("admissions"), F.sum("TOTAL_CLAIM_COST").cast("decimal(25,2)").alias("cost"))


def department_days(per_patient: DataFrame) -> DataFrame:
    """Admissions, cost and distinct patients per admission date and department."""
    return per_patient.groupBy("admit_date", "department_id").agg(
        F.sum("admissions").cast("bigint").alias("admissions"), F.sum("cost").cast("decimal(25,2)").alias("cost"),
        F.count("patient_id").cast("bigint").alias("patients"))


def claim_balances(ledger: DataFrame) -> DataFrame:
    """Per claim: lines, charges, payments, and id and balance of the last line."""
    order = last_line_order()
    return ledger.groupBy(F.col("CLAIM_ID").alias("claim_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.when(F.col("TYPE") == "CHARGE", F.col("AMOUNT")).otherwise(F.lit(0)))
        .cast("decimal(25,2)").alias("charges"),
        F.sum("PAYMENTS").cast("decimal(25,2)").alias("payments"),
        F.max_by("ID", order).alias("last_line_id"),
        F.max_by("OUTSTANDING", order).cast("decimal(15,2)").alias("outstanding"),
    )


def cleaned_ledger(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return clean_claims_transactions(raw, config)


def change_log_writer(path: str):
    """A ``foreachBatch`` function appending each batch's changed rows under its batch id.

    The batch folder is overwritten, so a batch replayed after a failure
    replaces its own earlier attempt instead of adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")
    return write


def current_rows(spark: SparkSession, root: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The stored table with the latest change per key, brought up to date with the change log.

    ``schema`` is that of the table when nothing has arrived yet.

    A version is named after the last batch it holds, and counts once its write is
    complete; older versions stay, so their readers aren't disturbed.
    """
    versions = [v for v in folder_names(spark, f"{root}/current") if path_exists(spark, f"{root}/current/{v}/_SUCCESS")]
    version = max(versions, default=None)
    held = int(version.split("-")[0]) if version else -1
    newer = [n for n in (int(name.split("=")[1]) for name in folder_names(spark, f"{root}/changes")) if n > held]
    if not newer:
        return spark.read.parquet(f"{root}/current/{version}") if version or not schema else spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", f"{root}/changes").parquet(*[f"{root}/changes/_batch={n}" for n in newer]) \
        .withColumn("_batch", F.col("_batch").cast("long"))
    if version:
        rows = rows.unionByName(spark.read.parquet(f"{root}/current/{version}").withColumn("_batch", F.lit(-1).cast("long")))
    values = [c for c in rows.columns if c not in keys and c != "_batch"]
    path = f"{root}/current/{max(newer):09d}-{uuid.uuid4().hex}"
    rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_row")).select(*keys, "_row.*").write.parquet(path)
    return spark.read.parquet(path)


STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_to_end(spark: SparkSession, writer) -> None:
    """Process everything available, with state on disk, then stop."""
    spark.conf.set(*STATE_STORE)
    writer.trigger(availableNow=True).start().awaitTermination()
