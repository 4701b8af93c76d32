"""Reports on the star-schema warehouse.

Each report takes a warehouse (derived from sources or stored) and returns a
DataFrame. Facts are aggregated to property id first and only then labelled
with property names, so joins see one row per property and month rather
than one per line, and each fact is summed separately before two facts are
combined (summing after a join would multiply one by the other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.dates import day_type, key_month, key_to_date, key_year, period
from innkeep.functions.money import TOTAL, as_total, pct, round_half_up, total
from innkeep.operators.ranking import top_groups
from innkeep.plans.facts import (
    FACT_CHECKIN_SQL, FACT_GIFT_SHOP_SALES_SQL, FACT_PAYROLL_SQL, FACT_PROPERTY_AMENITY_SQL,
    FACT_REVENUE_SQL,
)
from innkeep.plans.source_reports import ROOM_NIGHT_PREFIX

# The warehouse facts as DuckDB common table expressions, for reference SQL.
WAREHOUSE_FACTS_SQL = (
    "fact_revenue AS (" + FACT_REVENUE_SQL + "),\n"
    "fact_checkin AS (" + FACT_CHECKIN_SQL + "),\n"
    "fact_gift_shop_sales AS (" + FACT_GIFT_SHOP_SALES_SQL + "),\n"
    "fact_payroll AS (" + FACT_PAYROLL_SQL + "),\n"
    "fact_property_amenity AS (" + FACT_PROPERTY_AMENITY_SQL + ")\n"
)


def revenue_by_property(fact_revenue: DataFrame) -> DataFrame:
    """Hotel revenue per property id."""
    return fact_revenue.groupBy("property_id").agg(total("line_total").alias("hotel_revenue"))


def gift_by_property(fact_gift: DataFrame) -> DataFrame:
    """Gift-shop revenue per property id; every payment status counts."""
    return fact_gift.groupBy("property_id").agg(total("line_total").alias("gift_revenue"))


def monthly_property_revenue(wh) -> DataFrame:
    """Per property name and month: revenue lines, revenue and mean line total."""
    monthly = (wh.fact_revenue
               .groupBy("property_id", key_year("date_key").alias("yr"), key_month("date_key").alias("mo"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("line_total").alias("rev")))
    return (monthly.join(wh.properties().select("property_id", F.col("name").alias("property_name")),
                         "property_id")
            .groupBy("property_name", "yr", "mo")
            .agg(F.sum("n").cast("long").alias("line_count"), total("rev").alias("total_revenue"))
            .withColumn("avg_line_total", F.col("total_revenue").cast("double") / F.col("line_count"))
            .orderBy("property_name", "yr", "mo"))


def monthly_totals(wh) -> DataFrame:
    """Hotel revenue, check-ins, payroll in dollars and gift revenue of every month with a fact row."""
    measures = {
        "revenue": ("fact_revenue", F.sum("line_total")),
        "checkins": ("fact_checkin", F.count("*")),
        "payroll": ("fact_payroll", F.sum("gross_pay").cast("decimal(38,2)") / 100),
        "gift_revenue": ("fact_gift_shop_sales", F.sum("line_total")),
    }
    months = [key_year("date_key").alias("yr"), key_month("date_key").alias("mo")]
    out = None
    for name, (fact, value) in measures.items():
        part = wh.table(fact).groupBy(*months).agg(value.alias(name))
        out = part if out is None else out.join(part, ["yr", "mo"], "full")
    return out.select("yr", "mo", *(
        F.coalesce(c, F.lit(0)).cast("bigint" if c == "checkins" else "decimal(38,2)").alias(c) for c in measures))


# Over the source rows that have arrived.
ARRIVED_TOTALS_SQL = "WITH " + WAREHOUSE_FACTS_SQL + """,
m AS (
  SELECT date_key // 100 AS ym, line_total AS r, 0 AS c, 0 AS p, 0 AS g FROM fact_revenue
  WHERE transaction_id IN (SELECT folio_id FROM arrival)
  UNION ALL SELECT date_key // 100, 0, 1, 0, 0 FROM fact_checkin
  WHERE event_id IN (SELECT stay_event_id FROM arrival)
  UNION ALL SELECT date_key // 100, 0, 0, gross_pay, 0 FROM fact_payroll
  WHERE payroll_id IN (SELECT paycheck_id FROM arrival)
  UNION ALL SELECT date_key // 100, 0, 0, 0, line_total FROM fact_gift_shop_sales
  WHERE transaction_id IN (SELECT gift_order_id FROM arrival)
)
SELECT CAST(ym // 100 AS INTEGER) AS yr, CAST(ym % 100 AS INTEGER) AS mo, SUM(r) AS revenue,
       CAST(SUM(c) AS BIGINT) AS checkins, SUM(p) / 100.0 AS payroll, SUM(g) AS gift_revenue
FROM m GROUP BY ym
"""


MONTHLY_PROPERTY_REVENUE_SQL = "WITH " + WAREHOUSE_FACTS_SQL + """
SELECT h.name AS property_name, CAST(r.date_key // 10000 AS INTEGER) AS yr,
       CAST(r.date_key // 100 % 100 AS INTEGER) AS mo, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(r.line_total) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(r.line_total) AS DOUBLE) / COUNT(*) AS avg_line_total
FROM fact_revenue r JOIN hotel h ON h.id = r.property_id
GROUP BY 1, 2, 3
"""


def checkins_by_day_type(wh) -> DataFrame:
    """Weekend and weekday check-ins per hotel name, city and state."""
    per_property = (wh.fact_checkin
                    .groupBy("property_id", day_type(key_to_date("date_key")).alias("day_type"))
                    .agg(F.count(F.lit(1)).alias("n")))
    props = wh.properties().select("property_id", F.col("name").alias("property_name"), "city", "state")
    return (per_property.join(props, "property_id")
            .groupBy("property_name", "city", "state", "day_type")
            .agg(F.sum("n").cast("long").alias("checkin_count"))
            .orderBy("property_name", "city", "state", "day_type"))


CHECKINS_BY_DAY_TYPE_SQL = "WITH " + WAREHOUSE_FACTS_SQL + """
SELECT h.name AS property_name, h.city, h.state,
       CASE WHEN dayofweek(make_date(c.date_key // 10000, c.date_key // 100 % 100, c.date_key % 100))
                 IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(COUNT(*) AS BIGINT) AS checkin_count
FROM fact_checkin c JOIN hotel h ON h.id = c.property_id
GROUP BY 1, 2, 3, 4
"""


def hotel_vs_gift_revenue(wh) -> DataFrame:
    """Per property: hotel and gift revenue, their sum, and gift as a percent of hotel."""
    props = wh.properties().select("property_id", F.col("name").alias("property_name"))
    combined = (props
                .join(revenue_by_property(wh.fact_revenue), "property_id", "left")
                .join(gift_by_property(wh.fact_gift_shop_sales), "property_id", "left")
                .select("property_id", "property_name",
                        as_total("hotel_revenue").alias("hotel_revenue"),
                        as_total("gift_revenue").alias("gift_revenue")))
    return (combined.where((F.col("hotel_revenue") > 0) | (F.col("gift_revenue") > 0))
            .withColumn("total_revenue", (F.col("hotel_revenue") + F.col("gift_revenue")).cast(TOTAL))
            .withColumn("gift_pct", round_half_up(pct("gift_revenue", "hotel_revenue"), 2))
            .orderBy(F.col("total_revenue").desc(), "property_id"))


HOTEL_VS_GIFT_REVENUE_SQL = "WITH " + WAREHOUSE_FACTS_SQL + """,
hr AS (SELECT property_id, SUM(line_total) AS v FROM fact_revenue GROUP BY 1),
gr AS (SELECT property_id, SUM(line_total) AS v FROM fact_gift_shop_sales GROUP BY 1),
j AS (
  SELECT h.id AS property_id, h.name AS property_name,
         CAST(COALESCE(hr.v, 0) AS DECIMAL(38,2)) AS hotel_revenue,
         CAST(COALESCE(gr.v, 0) AS DECIMAL(38,2)) AS gift_revenue
  FROM hotel h LEFT JOIN hr ON hr.property_id = h.id LEFT JOIN gr ON gr.property_id = h.id
)
SELECT property_id, property_name, hotel_revenue, gift_revenue,
       CAST(hotel_revenue + gift_revenue AS DECIMAL(38,2)) AS total_revenue,
       CASE WHEN hotel_revenue = 0 THEN 0.0
            ELSE round(CAST(gift_revenue AS DOUBLE) / CAST(hotel_revenue AS DOUBLE) * 100, 2) END AS gift_pct
FROM j WHERE hotel_revenue > 0 OR gift_revenue > 0
"""


def gift_categories_by_property(wh) -> DataFrame:
    """Gift lines sold and revenue per hotel name and product category."""
    per_product = (wh.fact_gift_shop_sales.groupBy("property_id", "product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("line_total").alias("rev")))
    cats = wh.gift_products().select("product_id", F.coalesce("category", F.lit("Uncategorized"))
                                     .alias("category"))
    per_category = (per_product.join(cats, "product_id")
                    .groupBy("property_id", "category")
                    .agg(F.sum("n").alias("n"), F.sum("rev").alias("rev")))
    return (per_category.join(wh.properties().select("property_id", F.col("name").alias("property_name")),
                              "property_id")
            .groupBy("property_name", "category")
            .agg(F.sum("n").cast("long").alias("items_sold"), total("rev").alias("revenue"))
            .orderBy("property_name", F.col("revenue").desc(), "category"))


GIFT_CATEGORIES_BY_PROPERTY_SQL = "WITH " + WAREHOUSE_FACTS_SQL + """
SELECT h.name AS property_name, COALESCE(p.category, 'Uncategorized') AS category,
       CAST(COUNT(*) AS BIGINT) AS items_sold, CAST(SUM(g.line_total) AS DECIMAL(38,2)) AS revenue
FROM fact_gift_shop_sales g JOIN gift_product p ON p.id = g.product_id
JOIN hotel h ON h.id = g.property_id
GROUP BY 1, 2
"""


def top_property_trend(wh, n: int = 10) -> DataFrame:
    """Monthly revenue of the ``n`` hotel names with the highest total revenue.

    Totals per name decide the ranking, ties by name; nothing is cut before
    ranking. The chosen names (at most ``n``) are broadcast back into a
    semi-join over the monthly series.
    """
    monthly = (wh.fact_revenue
               .groupBy("property_id", key_year("date_key").alias("yr"), key_month("date_key").alias("mo"))
               .agg(F.sum("line_total").alias("rev"))
               .join(wh.properties().select("property_id", F.col("name").alias("property_name")),
                     "property_id")
               .groupBy("property_name", "yr", "mo")
               .agg(total("rev").alias("revenue")))
    totals = monthly.groupBy("property_name").agg(F.sum("revenue").alias("_total"))
    chosen = top_groups(monthly, ["property_name"], totals,
                        [F.col("_total").desc(), F.col("property_name").asc()], n)
    return (chosen.select("property_name", "yr", "mo", period("yr", "mo").alias("period"), "revenue")
            .orderBy("property_name", "yr", "mo"))


TOP_PROPERTY_TREND_SQL = "WITH " + WAREHOUSE_FACTS_SQL + """,
named AS (SELECT h.name AS property_name, r.date_key, r.line_total
          FROM fact_revenue r JOIN hotel h ON h.id = r.property_id),
top AS (SELECT property_name FROM named GROUP BY 1
        ORDER BY SUM(line_total) DESC, property_name ASC LIMIT 10)
SELECT property_name, CAST(date_key // 10000 AS INTEGER) AS yr,
       CAST(date_key // 100 % 100 AS INTEGER) AS mo,
       printf('%04d-%02d', date_key // 10000, date_key // 100 % 100) AS period,
       CAST(SUM(line_total) AS DECIMAL(38,2)) AS revenue
FROM named WHERE property_name IN (SELECT property_name FROM top)
GROUP BY 1, 2, 3, 4
"""


def revenue_mix_totals(wh) -> DataFrame:
    """Chain-wide hotel and gift revenue and gift as a percent of hotel."""
    hotel = wh.fact_revenue.agg(total("line_total").alias("hotel_revenue"))
    gift = wh.fact_gift_shop_sales.agg(total("line_total").alias("gift_revenue"))
    return (hotel.select("hotel_revenue", gift.select("gift_revenue").scalar().alias("gift_revenue"))
            .withColumn("gift_pct", pct("gift_revenue", "hotel_revenue")))


REVENUE_MIX_TOTALS_SQL = "WITH " + WAREHOUSE_FACTS_SQL + """,
t AS (SELECT CAST(COALESCE((SELECT SUM(line_total) FROM fact_revenue), 0) AS DECIMAL(38,2)) AS hotel_revenue,
             CAST(COALESCE((SELECT SUM(line_total) FROM fact_gift_shop_sales), 0) AS DECIMAL(38,2))
               AS gift_revenue)
SELECT hotel_revenue, gift_revenue,
       CASE WHEN hotel_revenue = 0 THEN 0.0
            ELSE CAST(gift_revenue AS DOUBLE) / CAST(hotel_revenue AS DOUBLE) * 100 END AS gift_pct
FROM t
"""


def monthly_revenue_by_room_type(wh) -> DataFrame:
    """Room nights sold and their revenue per room type and month."""
    rooms = wh.fact_revenue.where(F.col("description").startswith(ROOM_NIGHT_PREFIX))
    return (rooms.groupBy(F.expr(f"substring(description, {len(ROOM_NIGHT_PREFIX) + 1})").alias("room_type"),
                          F.floor(F.col("date_key") / 10000).cast("int").alias("yr"),
                          (F.floor(F.col("date_key") / 100) % 100).cast("int").alias("mo"))
            .agg(F.sum("quantity").alias("nights"), F.sum("line_total").cast("decimal(38,2)").alias("revenue"))
            .orderBy("room_type", "yr", "mo"))


MONTHLY_REVENUE_BY_ROOM_TYPE_SQL = "WITH f AS (" + FACT_REVENUE_SQL + """)
SELECT substr(description, 14) AS room_type, CAST(date_key // 10000 AS INT) AS yr,
       CAST(date_key // 100 % 100 AS INT) AS mo, CAST(SUM(quantity) AS BIGINT) AS nights,
       CAST(SUM(line_total) AS DECIMAL(38,2)) AS revenue
FROM f WHERE starts_with(description, 'Room Night - ') GROUP BY ALL
"""

