"""Repair of stored facts: find the months that differ from the sources and rebuild only those.

Incremental loads follow marks, so rows that came too late, were corrected or were sent twice can
leave a fact wrong for good. A full refresh would mend it, at the price of writing everything.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.dates import key_month, key_year
from innkeep.plans import warehouse as whmod
from innkeep.sources.store import TableStore
from innkeep.sources.tables import Sources


def checksum(columns: list[str]) -> Column:
    """A sum over rows that changes when a row is missing, repeated or altered, in any order.

    Two 64-bit hashes of each row are summed exactly. Which columns are null is hashed too, since
    Spark's hash skips nulls.
    """
    row = [*columns, F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))]
    return F.struct(*(F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)")).alias(f"h{seed}")
                      for seed in (1, 2)))


def compare_months(sources: Sources, store: TableStore) -> DataFrame:
    """Stored and source rows of each dated fact and month, and whether the two sides differ.

    Either side shrinks to one row a month before anything is shuffled for the comparison.
    """
    sides = None
    for name in whmod.MONTH_PARTITIONED:
        wanted = whmod.stored_fact(name, sources)
        for side, rows in (("stored", store.read(name)), ("source", wanted)):
            if rows is None:
                continue
            part = rows.groupBy(F.floor(F.col("date_key") / 100).cast("int").alias("month")).agg(
                F.count(F.lit(1)).alias("n"), checksum(sorted(wanted.columns)).alias("sum")).select(
                F.lit(name).alias("fact_table"), "month", F.lit(side).alias("side"), "n", "sum")
            sides = part if sides is None else sides.unionByName(part)

    def of(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    return sides.groupBy("fact_table", "month").agg(
        F.coalesce(of("stored", "n"), F.lit(0)).alias("stored_rows"),
        F.coalesce(of("source", "n"), F.lit(0)).alias("source_rows"),
        (~of("stored", "sum").eqNullSafe(of("source", "sum"))).alias("stale"))


def rebuild_stale_months(sources: Sources, store: TableStore, run_id: int | None = None) -> DataFrame:
    """Replace every month of the dated facts that doesn't hold exactly what the sources give.

    All repaired facts are committed at once; other months keep their files. If gift sales were
    repaired, stored gift rejects are written anew, as both come from the same orders. A fact that
    was never loaded is built whole. Returns a row for each fact and month that has rows on either
    side, with the row counts before the repair. A second run finds nothing to rebuild.
    """
    months = compare_months(sources, store).collect()  # one row for each fact and month
    stale = {name: sorted(r["month"] for r in months if r["stale"] and r["fact_table"] == name)
             for name in whmod.MONTH_PARTITIONED}

    def rebuild(name: str) -> dict:
        rows = whmod.stored_fact(name, sources).where(
            F.floor(F.col("date_key") / 100).cast("int").isin(stale[name]))
        entry = whmod.write_table(store, name, rows, "replace_parts", run_id)
        return {**entry, "notes": json.dumps([whmod.MONTH_COLUMN, stale[name]])}

    tasks = [lambda n=name: rebuild(n) for name in whmod.MONTH_PARTITIONED if stale[name]]
    if stale["fact_gift_shop_sales"] and store.has(whmod.GIFT_REJECTS):
        tasks.append(lambda: whmod.write_table(
            store, whmod.GIFT_REJECTS, whmod.stored_fact(whmod.GIFT_REJECTS, sources), "replace", run_id))
    if tasks:
        store.commit(whmod.run_concurrently(tasks))
    counted = store.spark.createDataFrame(
        [(r["fact_table"], r["month"] * 100, r["stored_rows"], r["source_rows"], r["stale"]) for r in months],
        "fact_table string, key int, stored_rows bigint, source_rows bigint, rebuilt boolean")
    return counted.select("fact_table", key_year("key").alias("yr"), key_month("key").alias("mo"),
                          "stored_rows", "source_rows", "rebuilt").orderBy("fact_table", "yr", "mo")
