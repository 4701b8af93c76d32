"""Months that differ from the sources are rebuilt, and only those."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from innkeep.plans import repairs
from innkeep.plans import warehouse as whmod
from innkeep.sources.store import TableStore
from innkeep.sources.tables import Sources


def rows_by_month(frame, columns):
    months = defaultdict(Counter)
    for r in frame.select(*columns).collect():
        months[r.date_key // 100][tuple(r)] += 1
    return months


def files_by_month(frame):
    months = defaultdict(set)
    for month, file in frame.select("date_month", F.input_file_name()).distinct().collect():
        months[month].add(file)
    return months


def test_month_without_source_rows_is_emptied(spark, small_dir, scratch_dir):
    src, store = Sources.parquet(spark, small_dir), TableStore(spark, scratch_dir)
    whmod.incremental_load(src, store)
    fewer = src.replace(paycheck=src.paycheck.where("pay_date < '2024-06-01'"))
    gone = [r for r in repairs.rebuild_stale_months(fewer, store).collect() if r.rebuilt]
    assert {(r.fact_table, r.source_rows) for r in gone} == {("fact_payroll", 0)}
    assert store.read("fact_payroll").agg(F.max("date_key")).first()[0] < 20240601
