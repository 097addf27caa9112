"""Writers for cleaned exports and typed tables.

Every writer replaces its target on rerun (Spark's ``overwrite`` mode), so a
restarted job leaves the same outputs as an uninterrupted one.  Row counts and
any extra metrics are gathered with an ``Observation`` during the write itself
instead of a second pass over the data.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

_ids = itertools.count()


def observe(df: DataFrame, metrics: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed by the next action on ``df``."""
    obs = Observation(f"carelake_metrics_{next(_ids)}")
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None,
                metrics: dict[str, Column] | None = None, max_records: int = 0) -> dict:
    """Write ``df`` to ``path`` and return ``{"rows": n, **metrics}``.

    ``fmt`` is ``"parquet"`` (typed) or ``"csv"`` (headed, no index column,
    quotes escaped by doubling, white space kept).  ``max_records`` starts a new
    file after so many rows.
    """
    wanted = {"rows": F.count(F.lit(1))}
    wanted.update(metrics or {})
    observed, obs = observe(df, wanted)
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    if fmt == "csv":
        (writer.option("header", True)
         .option("escape", '"')
         .option("emptyValue", "")
         .option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False)
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
         .option("dateFormat", "yyyy-MM-dd")
         .csv(path))
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return dict(obs.get)


def write_tables(tasks: list[tuple], max_parallel: int = 4, max_records: int = 0) -> list[dict]:
    """Run several independent ``write_table`` calls as concurrent Spark jobs.

    Each task is ``(df, path, fmt, partition_by)``.  Small writes then share
    the executors instead of waiting for each other; results come back in
    task order.
    """
    def run(task):
        df, path, fmt, parts = task
        return write_table(df, path, fmt, partition_by=parts, max_records=max_records)

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tasks)))) as pool:
        return list(pool.map(run, tasks))
