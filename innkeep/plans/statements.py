"""Monthly statements: profit per hotel, and how a month's revenue grew as late bills arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import key_month, key_year
from innkeep.functions.money import TOTAL, cents_to_dollars, ratio, total
from innkeep.operators.partitions import spread
from innkeep.plans.facts import FACT_GIFT_SHOP_SALES_SQL, FACT_PAYROLL_SQL, FACT_REVENUE_SQL
from innkeep.plans.source_reports import ROOM_NIGHT_PREFIX


def property_statement(wh) -> DataFrame:
    """Revenue by kind, payroll and margin per hotel and month, with year to date and last year.

    Each fact is summed to hotel months by itself before they meet, so none multiplies another.
    Everything after that holds one row per hotel and month.
    """
    amounts = ("room_revenue", "other_revenue", "gift_revenue", "payroll")
    month = (key_year("date_key").alias("yr"), key_month("date_key").alias("mo"))

    def monthly(fact: DataFrame, **sums: Column) -> DataFrame:
        rows = fact.groupBy("property_id", *month).agg(*(c.alias(name) for name, c in sums.items()))
        return rows.select("property_id", "yr", "mo", *(
            (F.col(a) if a in sums else F.lit(0)).cast(TOTAL).alias(a) for a in amounts))

    of_room = F.coalesce(F.col("description").startswith(ROOM_NIGHT_PREFIX), F.lit(False))
    parts = (monthly(wh.fact_revenue, room_revenue=total(F.when(of_room, F.col("line_total"))),
                     other_revenue=total(F.when(~of_room, F.col("line_total"))))
             .unionByName(monthly(wh.fact_gift_shop_sales, gift_revenue=total("line_total")))
             .unionByName(monthly(wh.fact_payroll, payroll=cents_to_dollars(F.sum("gross_pay")))))
    margin = F.col("room_revenue") + F.col("other_revenue") + F.col("gift_revenue") - F.col("payroll")
    rows = parts.groupBy("property_id", "yr", "mo").agg(*(total(a).alias(a) for a in amounts)).withColumn(
        "margin", margin.cast(TOTAL))
    so_far = Window.partitionBy("property_id", "yr").orderBy("mo")
    year_ago = Window.partitionBy("property_id").orderBy(F.col("yr") * 12 + F.col("mo")).rangeBetween(-12, -12)
    return rows.select(
        "*", F.sum("margin").over(so_far).cast(TOTAL).alias("ytd_margin"),
        F.max("margin").over(year_ago).alias("last_year_margin")).orderBy("property_id", "yr", "mo")


PROPERTY_STATEMENT_SQL = ("WITH r AS (" + FACT_REVENUE_SQL + "), g AS (" + FACT_GIFT_SHOP_SALES_SQL
                          + "), p AS (" + FACT_PAYROLL_SQL + """),
a AS (SELECT property_id, date_key, CASE WHEN starts_with(description, 'Room Night - ') THEN line_total END AS room,
             CASE WHEN NOT COALESCE(starts_with(description, 'Room Night - '), FALSE) THEN line_total END AS other,
             NULL AS gift, NULL AS pay FROM r
      UNION ALL SELECT property_id, date_key, NULL, NULL, line_total, NULL FROM g
      UNION ALL SELECT property_id, date_key, NULL, NULL, NULL, CAST(gross_pay AS DECIMAL(18,0)) FROM p),
m AS (SELECT property_id, date_key // 10000 AS yr, date_key // 100 % 100 AS mo,
             COALESCE(SUM(room), 0) AS room_revenue, COALESCE(SUM(other), 0) AS other_revenue,
             COALESCE(SUM(gift), 0) AS gift_revenue, COALESCE(SUM(pay), 0) / 100 AS payroll
      FROM a GROUP BY 1, 2, 3),
n AS (SELECT *, room_revenue + other_revenue + gift_revenue - payroll AS margin FROM m)
SELECT *, (SELECT SUM(margin) FROM n y WHERE y.property_id = n.property_id AND y.yr = n.yr AND y.mo <= n.mo)
            AS ytd_margin,
       (SELECT margin FROM n y WHERE y.property_id = n.property_id AND y.yr = n.yr - 1 AND y.mo = n.mo)
            AS last_year_margin
FROM n
""")


def revenue_restatements(fact_revenue: DataFrame, arrival: DataFrame, tasks: int | None = None) -> DataFrame:
    """What each extract added to each month's revenue, and how complete the month was by then.

    A bill arrives with its lines at its earliest arrival; bills that never arrived are left out.
    Every extract from the first that brought revenue of a month gives a row for it. ``tasks`` is
    the number of tasks that the fact's bills are dealt to; arrivals are dealt to as many.
    """
    arrived = arrival.where("arrived_at IS NOT NULL")
    listed = arrived.where("folio_id IS NOT NULL").select(F.col("folio_id").alias("transaction_id"), "arrived_at")
    first = spread(listed, "transaction_id", tasks=tasks).groupBy("transaction_id").agg(
        F.min("arrived_at").alias("arrived_at"))
    month = ["yr", "mo"]
    bills = fact_revenue.groupBy(
        "transaction_id", key_year("date_key").alias("yr"), key_month("date_key").alias("mo")).agg(
        total("line_total").alias("revenue"))
    added = bills.join(first, "transaction_id").groupBy(*month, "arrived_at").agg(
        total("revenue").alias("added_revenue"))
    # One date for each extract. A month holds one amount for each, so the fact is read only once.
    dates = arrived.agg(F.collect_set("arrived_at")).scalar()
    months = added.groupBy(*month).agg(
        F.min("arrived_at").alias("first"),
        F.map_from_entries(F.collect_list(F.struct("arrived_at", "added_revenue"))).alias("added")).withColumn(
        "dates", dates)
    rows = months.select(
        *month, "added", F.explode(F.filter("dates", lambda d: d >= F.col("first"))).alias("arrived_at"))
    so_far = Window.partitionBy(*month).orderBy("arrived_at")
    known = rows.select(
        *month, "arrived_at",
        F.coalesce(F.col("added")[F.col("arrived_at")], F.lit(0)).cast(TOTAL).alias("added_revenue")).withColumn(
        "known_revenue", F.sum("added_revenue").over(so_far).cast(TOTAL))
    final = F.last("known_revenue").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return known.select("*", ratio("known_revenue", final).alias("completeness")).orderBy(*month, "arrived_at")


REVENUE_RESTATEMENTS_SQL = "WITH f AS (" + FACT_REVENUE_SQL + """),
i AS (SELECT folio_id AS transaction_id, MIN(arrived_at) AS arrived_at FROM arrival WHERE folio_id IS NOT NULL
      GROUP BY 1),
b AS (SELECT date_key // 10000 AS yr, date_key // 100 % 100 AS mo, arrived_at, line_total
      FROM f JOIN i USING (transaction_id) WHERE arrived_at IS NOT NULL),
d AS (SELECT DISTINCT arrived_at FROM arrival),
m AS (SELECT yr, mo, MIN(arrived_at) AS first, SUM(line_total) AS final FROM b GROUP BY 1, 2),
k AS (SELECT yr, mo, d.arrived_at, MIN(final) AS final,
             COALESCE(SUM(line_total) FILTER (b.arrived_at = d.arrived_at), 0) AS added_revenue,
             SUM(line_total) FILTER (b.arrived_at <= d.arrived_at) AS known_revenue
      FROM m JOIN d ON d.arrived_at >= m.first JOIN b USING (yr, mo) GROUP BY 1, 2, 3)
SELECT *, CAST(known_revenue AS DOUBLE) / NULLIF(CAST(final AS DOUBLE), 0) AS completeness FROM k
"""
