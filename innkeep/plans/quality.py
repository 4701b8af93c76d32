"""Data-quality rules and their run log.

Each rule returns its counts as a one-row DataFrame; the suite stacks the
four rules as ``(rule_name, records_checked, records_passed,
records_failed, result)`` and appends them, with the run id, to the results
table. A failed record gives ``WARN`` and never stops a load. Every count is
0 on empty input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.text import blank, normalise
from innkeep.operators.partitions import spread
from innkeep.plans.warehouse_reports import WAREHOUSE_FACTS_SQL
from innkeep.sources.store import TableStore

RESULTS_TABLE = "validation_results"

RULES = (
    ("fk_integrity_revenue",
     "Revenue lines whose property, customer or product resolves to no dimension row"),
    ("null_completeness_check",
     "Warehouse rows with a null in a business-critical field"),
    ("date_range_coverage",
     "Distinct fact date keys missing from the calendar dimension"),
    ("cross_source_customer_overlap",
     "Hotel guests and gift-shop shoppers matched on normalised name and state"),
)

RESULT_SCHEMA = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("rule_description", T.StringType()),
    T.StructField("executed_at", T.TimestampType()),
    T.StructField("records_checked", T.LongType()),
    T.StructField("records_passed", T.LongType()),
    T.StructField("records_failed", T.LongType()),
    T.StructField("result", T.StringType()),
])


def _count_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def billed_lines(folio: DataFrame, folio_line: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Bills that have lines: their references, their lines and how many of those name no product."""
    products = dim_product.select("description").distinct().withColumn("_known_product", F.lit(True))
    lines = (folio_line.select("transaction_id", "description")
             .join(products, "description", "left")
             .groupBy("transaction_id")
             .agg(F.count(F.lit(1)).alias("_lines"),
                  _count_if(F.col("_known_product").isNull()).alias("_bad_product")))
    bills = folio.select(F.col("id").alias("transaction_id"), "hotel_id", "customer_id")
    return lines.join(spread(bills, "transaction_id"), "transaction_id")


def fk_integrity(folio: DataFrame, folio_line: DataFrame, hotel: DataFrame, guest: DataFrame,
                 dim_product: DataFrame) -> DataFrame:
    """Orphan references of revenue lines, before any reference is resolved.

    Lines are counted per bill (with their unknown-product count) and bills
    per (hotel, guest) pair before the reference lookups, so the lookups
    see one row per pair however many lines the house account has. A line
    failing two references counts twice, so ``records_passed`` can be
    negative.
    """
    pairs = (billed_lines(folio, folio_line, dim_product)
             .groupBy("hotel_id", "customer_id")
             .agg(F.sum("_lines").alias("_lines"), F.sum("_bad_product").alias("_bad_product")))
    hotels = hotel.select(F.col("id").alias("hotel_id"), F.lit(True).alias("_known_hotel"))
    guests = guest.select(F.col("id").alias("customer_id"), F.lit(True).alias("_known_guest"))
    flagged = pairs.join(hotels, "hotel_id", "left").join(guests, "customer_id", "left")
    counts = flagged.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("records_checked"),
        F.coalesce(F.sum(F.when(F.col("_known_hotel").isNull(), F.col("_lines"))), F.lit(0))
        .cast("long").alias("orphan_property"),
        F.coalesce(F.sum(F.when(F.col("_known_guest").isNull(), F.col("_lines"))), F.lit(0))
        .cast("long").alias("orphan_customer"),
        F.coalesce(F.sum("_bad_product"), F.lit(0)).cast("long").alias("orphan_product"))
    failed = F.col("orphan_property") + F.col("orphan_customer") + F.col("orphan_product")
    return counts.select("records_checked", "orphan_property", "orphan_customer", "orphan_product",
                         failed.alias("records_failed"),
                         (F.col("records_checked") - failed).alias("records_passed"))


FK_INTEGRITY_SQL = """
WITH c AS (SELECT l.description, f.hotel_id, f.customer_id
           FROM folio_line l JOIN folio f ON f.id = l.transaction_id),
k AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS records_checked,
         CAST(COUNT(*) FILTER (WHERE hotel_id NOT IN (SELECT id FROM hotel)) AS BIGINT) AS orphan_property,
         CAST(COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT id FROM guest)) AS BIGINT) AS orphan_customer,
         CAST(COUNT(*) FILTER (WHERE description NOT IN (SELECT description FROM folio_line))
              AS BIGINT) AS orphan_product
  FROM c
)
SELECT records_checked, orphan_property, orphan_customer, orphan_product,
       orphan_property + orphan_customer + orphan_product AS records_failed,
       records_checked - (orphan_property + orphan_customer + orphan_product) AS records_passed
FROM k
"""


def null_completeness(dim_customer: DataFrame, fact_revenue: DataFrame,
                      fact_payroll: DataFrame) -> DataFrame:
    """Rows with a null in a critical field, each row counted once per table."""
    parts = [
        dim_customer.agg(F.count(F.lit(1)).alias("n"),
                         _count_if(F.col("first_name").isNull() | F.col("last_name").isNull()).alias("bad")),
        fact_revenue.agg(F.count(F.lit(1)).alias("n"),
                         _count_if(F.col("date_key").isNull() | F.col("amount_per").isNull()).alias("bad")),
        fact_payroll.agg(F.count(F.lit(1)).alias("n"),
                         _count_if(F.col("date_key").isNull() | F.col("gross_pay").isNull()
                                   | F.col("net_pay").isNull()).alias("bad")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (stacked.agg(F.sum("n").cast("long").alias("records_checked"),
                        F.sum("bad").cast("long").alias("records_failed"))
            .select("records_checked",
                    (F.col("records_checked") - F.col("records_failed")).alias("records_passed"),
                    "records_failed"))


def date_coverage(facts: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """Distinct fact date keys per fact, and those missing from the calendar; plus ``all``."""
    calendar = dim_date.select("date_key").withColumn("_in_calendar", F.lit(True))
    per_fact = None
    for name, fact in facts.items():
        keys = fact.select("date_key").distinct().join(calendar, "date_key", "left")
        row = keys.agg(F.count(F.lit(1)).alias("records_checked"),
                       _count_if(F.col("_in_calendar").isNull()).alias("records_failed")
                       ).select(F.lit(name).alias("fact_table"), "records_checked", "records_failed")
        per_fact = row if per_fact is None else per_fact.unionByName(row)
    total = per_fact.agg(F.sum("records_checked").cast("long").alias("records_checked"),
                         F.sum("records_failed").cast("long").alias("records_failed")
                         ).select(F.lit("all").alias("fact_table"), "records_checked", "records_failed")
    return per_fact.unionByName(total).select(
        "fact_table", "records_checked",
        (F.col("records_checked") - F.col("records_failed")).alias("records_passed"), "records_failed")


def customer_overlap(guest: DataFrame, shopper: DataFrame) -> DataFrame:
    """Distinct normalised (first, last, state) triples of guests against shoppers.

    One tagged union grouped by triple: map-side aggregation collapses
    repeated people before the shuffle, and one pass yields all counts.
    """
    def triples(df: DataFrame, side: str) -> DataFrame:
        return df.select(normalise("first_name").alias("f"), normalise("last_name").alias("l"),
                         normalise("state").alias("s"),
                         F.lit(side == "guest").alias("_g"), F.lit(side == "shopper").alias("_s"))

    shoppers = shopper.where(~(blank("first_name") | blank("last_name") | blank("state")))
    tagged = triples(guest, "guest").unionByName(triples(shoppers, "shopper"))
    per_triple = tagged.groupBy("f", "l", "s").agg(F.max("_g").alias("g"), F.max("_s").alias("sh"))
    counts = per_triple.agg(
        _count_if(F.col("g")).alias("guest_unique"),
        _count_if(F.col("sh")).alias("shopper_unique"),
        _count_if(F.col("g") & F.col("sh")).alias("both"))

    def share(a, b):
        return F.when(F.col(b) == 0, F.lit(0.0)).otherwise(F.col(a).cast("double") / F.col(b) * 100)

    return counts.select(
        "guest_unique", "shopper_unique", "both",
        (F.col("guest_unique") - F.col("both")).alias("guest_only"),
        (F.col("shopper_unique") - F.col("both")).alias("shopper_only"),
        share("both", "guest_unique").alias("pct_of_guests"),
        share("both", "shopper_unique").alias("pct_of_shoppers"),
        (F.col("guest_unique") + F.col("shopper_unique")).alias("records_checked"),
        (F.col("both") * 2).alias("records_passed"),
        (F.col("guest_unique") + F.col("shopper_unique") - 2 * F.col("both")).alias("records_failed"))


CUSTOMER_OVERLAP_SQL = r"""
WITH g AS (SELECT DISTINCT lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS f,
                           lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS l,
                           lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS s FROM guest),
sh AS (SELECT DISTINCT lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS f,
                       lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS l,
                       lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS s FROM shopper
       WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND state IS NOT NULL),
shn AS (SELECT * FROM sh WHERE f <> '' AND l <> '' AND s <> ''),
c AS (SELECT (SELECT COUNT(*) FROM g) AS gu, (SELECT COUNT(*) FROM shn) AS su,
             (SELECT COUNT(*) FROM (SELECT * FROM g INTERSECT SELECT * FROM shn)) AS b)
SELECT CAST(gu AS BIGINT) AS guest_unique, CAST(su AS BIGINT) AS shopper_unique, CAST(b AS BIGINT) AS both,
       CAST(gu - b AS BIGINT) AS guest_only, CAST(su - b AS BIGINT) AS shopper_only,
       CASE WHEN gu = 0 THEN 0.0 ELSE b * 100.0 / gu END AS pct_of_guests,
       CASE WHEN su = 0 THEN 0.0 ELSE b * 100.0 / su END AS pct_of_shoppers,
       CAST(gu + su AS BIGINT) AS records_checked, CAST(2 * b AS BIGINT) AS records_passed,
       CAST(gu + su - 2 * b AS BIGINT) AS records_failed
FROM c
"""


def rule_rows(fk: DataFrame, nulls: DataFrame, coverage: DataFrame, overlap: DataFrame) -> DataFrame:
    """The four rules as ``(rule_name, checked, passed, failed, result)`` rows."""
    cols = ["records_checked", "records_passed", "records_failed"]
    parts = [
        fk.select(F.lit(RULES[0][0]).alias("rule_name"), *cols),
        nulls.select(F.lit(RULES[1][0]).alias("rule_name"), *cols),
        coverage.where(F.col("fact_table") == "all").select(F.lit(RULES[2][0]).alias("rule_name"), *cols),
        overlap.select(F.lit(RULES[3][0]).alias("rule_name"), *cols),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(c).cast("long").alias(c) if c != "rule_name" else F.col(c)
                        for c in ["rule_name", *cols]],
                      F.when(F.col("records_failed") == 0, "PASS").otherwise("WARN").alias("result"))


def validation_suite(sources, wh, store: TableStore | None = None,
                     run_id: int | None = None) -> DataFrame:
    """Run the four rules; append their results under ``run_id`` when a store is given."""
    fk = fk_integrity(sources.folio, sources.folio_line, sources.hotel, sources.guest, wh.dim_product)
    nulls = null_completeness(wh.dim_customer, wh.fact_revenue, wh.fact_payroll)
    coverage = date_coverage({name: wh.table(name) for name in
                              ("fact_revenue", "fact_checkin", "fact_gift_shop_sales", "fact_payroll")},
                             wh.dim_date)
    overlap = customer_overlap(sources.guest, sources.shopper)
    rules = rule_rows(fk, nulls, coverage, overlap)
    if store is None:
        return rules
    rows = rules.collect()  # four rows, one per rule
    record_results(store, run_id, rows)
    return store.spark.createDataFrame(
        [(r["rule_name"], r["records_checked"], r["records_passed"], r["records_failed"], r["result"])
         for r in rows],
        "rule_name string, records_checked bigint, records_passed bigint, records_failed bigint, result string")


def record_results(store: TableStore, run_id: int | None, rows) -> None:
    """Append rule results to the results table, numbered after earlier results."""
    existing = store.read(RESULTS_TABLE, RESULT_SCHEMA)
    start = 0
    if existing is not None:
        start = existing.agg(F.max("result_id")).first()[0] or 0
    descriptions = dict(RULES)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    records = [(start + i + 1, run_id, r["rule_name"], descriptions.get(r["rule_name"]), now,
                r["records_checked"], r["records_passed"], r["records_failed"], r["result"])
               for i, r in enumerate(rows)]
    store.append_rows(RESULTS_TABLE, records, RESULT_SCHEMA)


_FACTS = WAREHOUSE_FACTS_SQL

NULL_COMPLETENESS_SQL = "WITH " + _FACTS + """,
c AS (
  SELECT (SELECT COUNT(*) FROM guest) + (SELECT COUNT(*) FROM fact_revenue)
           + (SELECT COUNT(*) FROM fact_payroll) AS checked,
         (SELECT COUNT(*) FROM guest WHERE first_name IS NULL OR last_name IS NULL)
           + (SELECT COUNT(*) FROM fact_revenue WHERE date_key IS NULL OR amount_per IS NULL)
           + (SELECT COUNT(*) FROM fact_payroll WHERE date_key IS NULL OR gross_pay IS NULL OR net_pay IS NULL)
           AS failed
)
SELECT CAST(checked AS BIGINT) AS records_checked, CAST(checked - failed AS BIGINT) AS records_passed,
       CAST(failed AS BIGINT) AS records_failed
FROM c
"""

_COVERAGE_ROWS = """,
k AS (
  SELECT 'fact_revenue' AS fact_table, date_key FROM (SELECT DISTINCT date_key FROM fact_revenue)
  UNION ALL SELECT 'fact_checkin', date_key FROM (SELECT DISTINCT date_key FROM fact_checkin)
  UNION ALL SELECT 'fact_gift_shop_sales', date_key FROM (SELECT DISTINCT date_key FROM fact_gift_shop_sales)
  UNION ALL SELECT 'fact_payroll', date_key FROM (SELECT DISTINCT date_key FROM fact_payroll)
),
per AS (
  SELECT fact_table, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE date_key NOT BETWEEN 20200101 AND 20301231) AS failed
  FROM k GROUP BY fact_table
),
cov AS (
  SELECT fact_table, checked, failed FROM per
  UNION ALL SELECT 'all', SUM(checked), SUM(failed) FROM per
)
"""

DATE_COVERAGE_SQL = "WITH " + _FACTS + _COVERAGE_ROWS + """
SELECT fact_table, CAST(checked AS BIGINT) AS records_checked,
       CAST(checked - failed AS BIGINT) AS records_passed, CAST(failed AS BIGINT) AS records_failed
FROM cov
"""

VALIDATION_SUITE_SQL = "WITH " + _FACTS + _COVERAGE_ROWS + """,
fk AS (""" + FK_INTEGRITY_SQL + """),
nc AS (""" + NULL_COMPLETENESS_SQL.replace("WITH " + _FACTS + ",", "WITH ", 1) + """),
ov AS (""" + CUSTOMER_OVERLAP_SQL + """),
r AS (
  SELECT 'fk_integrity_revenue' AS rule_name, records_checked, records_passed, records_failed FROM fk
  UNION ALL SELECT 'null_completeness_check', records_checked, records_passed, records_failed FROM nc
  UNION ALL SELECT 'date_range_coverage', checked, checked - failed, failed FROM cov WHERE fact_table = 'all'
  UNION ALL SELECT 'cross_source_customer_overlap', records_checked, records_passed, records_failed FROM ov
)
SELECT rule_name, CAST(records_checked AS BIGINT) AS records_checked,
       CAST(records_passed AS BIGINT) AS records_passed, CAST(records_failed AS BIGINT) AS records_failed,
       CASE WHEN records_failed = 0 THEN 'PASS' ELSE 'WARN' END AS result
FROM r
"""
