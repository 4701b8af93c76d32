"""Governed loads: a run log around every warehouse load.

A run appends a ``Running`` row when it opens and a closing row with its
status, duration, fact rows written and gift rejects when it ends; the
latest row of a run id is its state. A failure is recorded before it is
raised again.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.plans import warehouse as whmod
from innkeep.plans.quality import RESULT_SCHEMA, RESULTS_TABLE
from innkeep.sources.store import TableStore
from innkeep.sources.tables import Sources

RUNS_TABLE = "etl_runs"

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("records_rejected", T.LongType()),
    T.StructField("notes", T.StringType()),
])

FACTS_COUNTED = ("fact_revenue", "fact_checkin", "fact_gift_shop_sales", "fact_payroll",
                 "fact_property_amenity")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def next_run_id(store: TableStore) -> int:
    runs = store.read(RUNS_TABLE, RUN_SCHEMA)
    if runs is None:
        return 1
    return int(runs.agg(F.max("run_id")).first()[0] or 0) + 1


def _written_by(store: TableStore, run_id: int) -> tuple[int, int]:
    processed = rejected = 0
    for row in store._commits():
        if row["run_id"] != run_id:
            continue
        if row["table_name"] in FACTS_COUNTED:
            processed += int(row["rows"] or 0)
        elif row["table_name"] == whmod.GIFT_REJECTS:
            rejected += int(row["rows"] or 0)
    return processed, rejected


def governed_run(sources: Sources, store: TableStore, mode: str = "full",
                 load_notes: str | None = None) -> DataFrame:
    """Run a full or incremental load under a run row; return the closed run row.

    ``load_notes`` are kept with the commits of the load.
    """
    if mode not in ("full", "incremental"):
        raise ValueError("mode must be 'full' or 'incremental'")
    run_id = next_run_id(store)
    job = f"warehouse_load_{mode}"
    start = _now()
    clock = time.monotonic()
    store.append_rows(RUNS_TABLE, [(run_id, job, start, None, None, "Running", 0, 0, None)], RUN_SCHEMA)
    status, notes, error = "Success", None, None
    try:
        if mode == "full":
            whmod.full_refresh(sources, store, run_id=run_id, notes=load_notes)
        else:
            whmod.incremental_load(sources, store, run_id=run_id, notes=load_notes)
    except Exception as exc:
        status, notes, error = "Failure", f"{type(exc).__name__}: {exc}", exc
    end = _now()
    duration = time.monotonic() - clock
    processed, rejected = _written_by(store, run_id)
    closed = (run_id, job, start, end, float(duration), status, processed, rejected, notes)
    store.append_rows(RUNS_TABLE, [closed], RUN_SCHEMA)
    if error is not None:
        raise error
    return store.spark.createDataFrame([closed], RUN_SCHEMA)


def run_history(store: TableStore) -> DataFrame:
    """Latest state of every run, with the rule results recorded for it, in id order."""
    runs = store.read(RUNS_TABLE, RUN_SCHEMA)
    if runs is None:
        runs = store.spark.createDataFrame([], RUN_SCHEMA)
    latest = Window.partitionBy("run_id").orderBy(
        F.col("end_time").desc_nulls_last(), F.col("status").desc())
    current = (runs.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
               .select("run_id", "job_name", "status", "records_processed", "records_rejected"))
    results = store.read(RESULTS_TABLE, RESULT_SCHEMA)
    if results is None:
        results = store.spark.createDataFrame([], RESULT_SCHEMA)
    per_run = results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rules_run"),
        F.sum(F.when(F.col("records_failed") > 0, 1).otherwise(0)).alias("rules_warned"))
    return (current.join(per_run, "run_id", "left")
            .select("run_id", "job_name", "status", "records_processed", "records_rejected",
                    F.coalesce("rules_run", F.lit(0)).cast("long").alias("rules_run"),
                    F.coalesce("rules_warned", F.lit(0)).cast("long").alias("rules_warned"))
            .orderBy("run_id"))
