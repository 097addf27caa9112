"""Claims and ledger reports: reconciliation, line types and billing-party status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_whole_number

SUM_TYPE = "decimal(25,2)"


def last_line_order():
    """Order of ledger lines within a claim: latest posting, then highest line number, then id."""
    return F.struct(F.col("TODATE"), parse_whole_number("CHARGEID"), F.col("ID"))


def claim_ledger_reconciliation(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each claim's outstanding total against its ledger lines and last posted balance.

    Lines are aggregated per claim (``max_by`` picks the last line without
    sorting), then matched one-to-one to the claims.
    """
    per_claim = transactions.groupBy(F.col("CLAIM_ID").alias("claim_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("TYPE") == "CHARGE", F.col("AMOUNT")).otherwise(F.lit(0))).alias("charges"),
        F.sum("PAYMENTS").alias("payments"),
        F.sum("ADJUSTMENTS").alias("adjustments"),
        F.sum("TRANSFERS").alias("transfers"),
        F.max_by("OUTSTANDING", last_line_order()).alias("ledger_outstanding"))
    c = claims.select(F.col("Id").alias("claim_id"), F.col("TOTAL_OUTSTANDING").alias("claim_outstanding"))
    joined = c.join(per_claim, "claim_id", "left")
    return joined.select(
        "claim_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.col("charges").cast(SUM_TYPE).alias("charges"),
        F.col("payments").cast(SUM_TYPE).alias("payments"),
        F.col("adjustments").cast(SUM_TYPE).alias("adjustments"),
        F.col("transfers").cast(SUM_TYPE).alias("transfers"),
        F.col("ledger_outstanding").cast("decimal(15,2)").alias("ledger_outstanding"),
        "claim_outstanding",
        F.coalesce(F.col("ledger_outstanding") == F.col("claim_outstanding"), F.lit(False)).alias("matches"),
    )


def transaction_type_summary(transactions: DataFrame) -> DataFrame:
    """Lines, amounts and distinct places of service per line type and service year."""
    per_place = transactions.groupBy(
        F.col("TYPE").alias("type"), F.year("FROMDATE").alias("year"),
        F.col("PLACEOFSERVICE").alias("_place")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("AMOUNT").alias("_amount"),
        F.sum("PAYMENTS").alias("_payments"), F.sum("ADJUSTMENTS").alias("_adjustments"),
        F.sum("TRANSFERS").alias("_transfers"))
    return per_place.groupBy("type", "year").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum("_amount").cast(SUM_TYPE).alias("amount"),
        F.sum("_payments").cast(SUM_TYPE).alias("payments"),
        F.sum("_adjustments").cast(SUM_TYPE).alias("adjustments"),
        F.sum("_transfers").cast(SUM_TYPE).alias("transfers"),
        F.count("_place").cast("bigint").alias("places"))


def claim_status_mix(claims: DataFrame) -> DataFrame:
    """Claims and balances by billing party (primary, secondary, patient) and status."""
    parties = F.array(
        F.struct(F.lit("primary").alias("party"), F.col("STATUS1").alias("status"),
                 F.col("OUTSTANDING1").alias("balance")),
        F.struct(F.lit("secondary").alias("party"), F.col("STATUS2").alias("status"),
                 F.col("OUTSTANDING2").alias("balance")),
        F.struct(F.lit("patient").alias("party"), F.col("STATUSP").alias("status"),
                 F.col("OUTSTANDINGP").alias("balance")),
    )
    long = claims.select(F.inline(parties))
    return long.groupBy("party", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.sum("balance").cast(SUM_TYPE).alias("balance"),
        F.count_if(F.col("balance") > 0).cast("bigint").alias("with_balance"))
