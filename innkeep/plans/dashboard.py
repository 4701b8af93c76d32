"""Dashboard datasets: headline KPIs and chart series for one filter setting.

Every dataset honours an inclusive date range on the fact date key; when the
range is not given it defaults to the first and last day with hotel revenue.
The default bounds enter the plan as scalar subqueries, so a dataset stays a
single lazy plan. Some datasets also honour a property-name list (empty
means all) and a top-N size from 5 to 30.

Over a stored warehouse the facts are partitioned by month, and the range
is applied to the month column as well, so whole months are skipped.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.dates import (
    CALENDAR_END, CALENDAR_START, day_type, key_month, key_to_date, key_year, period, to_key,
)
from innkeep.functions.money import (
    TOTAL, as_total, cents_to_dollars, pct, round_half_even, total, whole_dollars,
)
from innkeep.operators.filters import ReportFilter, in_names
from innkeep.operators.ranking import check_top_n, top_n, with_rank
from innkeep.plans.warehouse import MONTH_COLUMN
from innkeep.plans.warehouse_reports import WAREHOUSE_FACTS_SQL


# ------------------------------------------------------------------ range

@dataclasses.dataclass(frozen=True)
class KeyRange:
    """Start and end date keys as columns (literals or scalar subqueries).

    ``revenue_start``/``revenue_end`` are the bounds to use on the revenue
    fact itself. A defaulted end is the first or last revenue day inside the
    calendar, so on revenue it filters exactly like the calendar's own end,
    a literal that reaches the scan; other facts need the true bound.
    """

    start: Column
    end: Column
    revenue_start: Column
    revenue_end: Column

    def applies(self, df: DataFrame, key_col: str = "date_key", revenue: bool = False) -> DataFrame:
        lo, hi = (self.revenue_start, self.revenue_end) if revenue else (self.start, self.end)
        cond = F.col(key_col).between(lo, hi)
        if MONTH_COLUMN in df.columns:
            cond = cond & F.col(MONTH_COLUMN).between(F.floor(lo / 100), F.floor(hi / 100))
        return df.where(cond)

    def revenue(self, df: DataFrame) -> DataFrame:
        return self.applies(df, revenue=True)


def revenue_key_bounds(wh, calendar_start=CALENDAR_START, calendar_end=CALENDAR_END) -> DataFrame:
    """One row: smallest and largest revenue date key inside the calendar."""
    lo, hi = to_key(calendar_start), to_key(calendar_end)
    facts = wh.revenue_dates().where(F.col("date_key").between(lo, hi))
    return facts.agg(F.min("date_key").alias("first_key"), F.max("date_key").alias("last_key"))


def resolve_range(wh, f: ReportFilter) -> KeyRange:
    """The filter's dates, with missing ends taken from the revenue date bounds."""
    start, end = f.start_key, f.end_key
    if start is not None and end is not None:
        return KeyRange(F.lit(start), F.lit(end), F.lit(start), F.lit(end))
    bounds = revenue_key_bounds(wh)
    lo = F.lit(start) if start is not None else bounds.select("first_key").scalar()
    hi = F.lit(end) if end is not None else bounds.select("last_key").scalar()
    rev_lo = F.lit(start if start is not None else to_key(CALENDAR_START))
    rev_hi = F.lit(end if end is not None else to_key(CALENDAR_END))
    return KeyRange(lo, hi, rev_lo, rev_hi)


def _named_ids(wh, names: Sequence[str]) -> DataFrame:
    """Property ids whose name is among ``names`` (all when empty), with the name."""
    props = wh.properties().select("property_id", F.col("name").alias("property_name"))
    return props.where(in_names("property_name", names))


# ------------------------------------------------------------ the datasets

def revenue_date_bounds(wh) -> DataFrame:
    """First and last calendar date with hotel revenue; both null when there is none."""
    b = revenue_key_bounds(wh)
    return b.select(key_to_date("first_key").alias("first_date"), key_to_date("last_key").alias("last_date"))


def property_names(wh) -> DataFrame:
    """Distinct hotel names in code-point order: the property filter's choices."""
    return wh.properties().select("name").distinct().orderBy("name")


def kpi_revenue(wh, f: ReportFilter = ReportFilter(), whole: bool = False) -> DataFrame:
    """Hotel revenue and distinct bills in range.

    ``whole`` cuts each line total toward zero to whole dollars before summing.
    """
    r = resolve_range(wh, f)
    rows = r.revenue(wh.fact_revenue)
    amount = whole_dollars("line_total") if whole else F.col("line_total")
    return rows.agg(total(amount).alias("total_revenue"),
                    F.countDistinct("transaction_id").alias("total_transactions"))


def kpi_checkins(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Check-ins in range."""
    r = resolve_range(wh, f)
    return r.applies(wh.fact_checkin).agg(F.count(F.lit(1)).alias("total_checkins"))


def kpi_yoy_revenue(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Revenue of the end date's year against the year before, both clipped to the range.

    Revenue is summed once per year; without an end date the last of these years counts.
    """
    start = f.start_key if f.start_key is not None else to_key(CALENDAR_START)
    end = f.end_key if f.end_key is not None else to_key(CALENDAR_END)
    years = (wh.fact_revenue.where(F.col("date_key").between(start, end))
             .groupBy(key_year("date_key").alias("_yr")).agg(total("line_total").alias("revenue")))
    current = F.lit(f.end_key // 10000) if f.end_key is not None else F.max("_yr")
    # One entry for each year of the calendar.
    found = years.agg(current.cast("int").alias("current_year"), F.map_from_entries(
        F.collect_list(F.struct("_yr", "revenue"))).alias("_of"))
    none = F.lit(0).cast(TOTAL)
    agg = found.select(
        "current_year", F.coalesce(F.col("_of")[F.col("current_year")], none).alias("current_revenue"),
        F.coalesce(F.col("_of")[F.col("current_year") - 1], none).alias("prior_revenue"))
    return agg.select(
        "current_year", "current_revenue", "prior_revenue",
        (F.col("current_revenue") - F.col("prior_revenue")).cast(TOTAL).alias("difference"),
        pct(F.col("current_revenue") - F.col("prior_revenue"), "prior_revenue").alias("pct_change"))


def revenue_trend(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Hotel revenue per calendar month in range."""
    r = resolve_range(wh, f)
    return (r.revenue(wh.fact_revenue)
            .groupBy(key_year("date_key").alias("yr"), key_month("date_key").alias("mo"))
            .agg(total("line_total").alias("revenue"))
            .select("yr", "mo", period("yr", "mo").alias("period"), "revenue")
            .orderBy("yr", "mo"))


def payment_mix(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Revenue lines and revenue per payment method in range."""
    r = resolve_range(wh, f)
    return (r.revenue(wh.fact_revenue).groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("line_count"), total("line_total").alias("revenue"))
            .orderBy(F.col("revenue").desc(), "payment_method"))


def _revenue_per_name(wh, r: KeyRange, names: Sequence[str]) -> DataFrame:
    per_property = r.revenue(wh.fact_revenue).groupBy("property_id").agg(
        F.sum("line_total").alias("rev"))
    return (per_property.join(_named_ids(wh, names), "property_id")
            .groupBy("property_name").agg(total("rev").alias("revenue")))


def top_properties(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """The ``n`` hotel names with the most revenue in range, ranked from 1."""
    n = check_top_n(f.n)
    r = resolve_range(wh, f)
    order = [F.col("revenue").desc(), F.col("property_name").asc()]
    best = top_n(_revenue_per_name(wh, r, f.names), order, n)
    return with_rank(best, order).select("rank", "property_name", "revenue").orderBy("rank")


def kpi_payroll(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Gross payroll in dollars, distinct employees paid, payroll as a percent of revenue."""
    r = resolve_range(wh, f)
    pay = r.applies(wh.fact_payroll).agg(
        F.coalesce(F.sum("gross_pay"), F.lit(0)).alias("_cents"),
        F.countDistinct("employee_id").alias("employee_count"))
    revenue = r.revenue(wh.fact_revenue).agg(total("line_total").alias("revenue")).select("revenue").scalar()
    out = pay.select(cents_to_dollars("_cents").alias("total_payroll"), "employee_count",
                     revenue.alias("_revenue"))
    return out.select("total_payroll", "employee_count",
                      F.when(F.col("_revenue") <= 0, F.lit(0.0))
                      .otherwise(pct("total_payroll", "_revenue")).alias("labor_pct"))


def labor_cost_by_property(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Payroll, revenue and labor percent per (name, revenue) group, top ``n`` by ratio.

    Revenue and payroll are each summed per hotel id before being combined;
    same-named hotels merge only when their revenues are equal.
    """
    n = check_top_n(f.n)
    r = resolve_range(wh, f)
    rev = r.revenue(wh.fact_revenue).groupBy("property_id").agg(total("line_total").alias("revenue"))
    pay = r.applies(wh.fact_payroll).groupBy("property_id").agg(F.sum("gross_pay").alias("_cents"))
    per_id = (rev.join(pay, "property_id", "left")
              .join(_named_ids(wh, f.names), "property_id")
              .select("property_name", "revenue", F.coalesce("_cents", F.lit(0)).alias("_cents")))
    groups = (per_id.groupBy("property_name", "revenue")
              .agg(cents_to_dollars(F.sum("_cents")).alias("payroll"))
              .where(F.col("revenue") > 0)
              .withColumn("_ratio", F.col("payroll").cast("double") / F.col("revenue").cast("double")))
    best = top_n(groups, [F.col("_ratio").desc(), F.col("property_name").asc(), F.col("revenue").asc()], n)
    return (best.select("property_name", "payroll", "revenue",
                        round_half_even(F.col("_ratio") * 100, 2).alias("labor_pct"))
            .orderBy(F.col("labor_pct").desc(), "property_name", "revenue"))


def top_checkins_by_day_type(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Weekend and weekday check-ins for the ``n`` busiest hotel names; two rows per name."""
    n = check_top_n(f.n)
    r = resolve_range(wh, f)
    per_id = (r.applies(wh.fact_checkin)
              .groupBy("property_id")
              .agg(F.count(F.when(day_type(key_to_date("date_key")) == "Weekend", 1)).alias("_we"),
                   F.count(F.lit(1)).alias("_all")))
    per_name = (per_id.join(_named_ids(wh, f.names), "property_id")
                .groupBy("property_name")
                .agg(F.sum("_we").alias("_we"), F.sum("_all").alias("_all")))
    best = top_n(per_name, [F.col("_all").desc(), F.col("property_name").asc()], n)
    stacked = best.select(
        "property_name",
        F.explode(F.array(
            F.struct(F.lit("Weekend").alias("day_type"), F.col("_we").alias("checkin_count")),
            F.struct(F.lit("Weekday").alias("day_type"), (F.col("_all") - F.col("_we")).alias("checkin_count")),
        )).alias("_row"))
    return (stacked.select("property_name", "_row.day_type", F.col("_row.checkin_count").cast("long")
                           .alias("checkin_count"))
            .orderBy("property_name", "day_type"))


def kpi_gift_share(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Gift revenue in range and its percent of hotel revenue."""
    r = resolve_range(wh, f)
    gift = r.applies(wh.fact_gift_shop_sales).agg(total("line_total").alias("gift_revenue"))
    hotel = r.revenue(wh.fact_revenue).agg(total("line_total").alias("h")).select("h").scalar()
    return (gift.select("gift_revenue", hotel.alias("hotel_revenue"))
            .withColumn("gift_pct", pct("gift_revenue", "hotel_revenue")))


def top_hotel_vs_gift(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """The ``n`` hotel names with the largest combined hotel and gift revenue in range."""
    n = check_top_n(f.n)
    r = resolve_range(wh, f)
    names = _named_ids(wh, f.names)
    hotel = (r.revenue(wh.fact_revenue).groupBy("property_id").agg(F.sum("line_total").alias("h"))
             .join(names, "property_id").groupBy("property_name").agg(total("h").alias("hotel_revenue")))
    gift = (r.applies(wh.fact_gift_shop_sales).groupBy("property_id").agg(F.sum("line_total").alias("g"))
            .join(names, "property_id").groupBy("property_name").agg(total("g").alias("gift_revenue")))
    combined = (names.select("property_name").distinct()
                .join(hotel, "property_name", "left").join(gift, "property_name", "left")
                .select("property_name", as_total("hotel_revenue").alias("hotel_revenue"),
                        as_total("gift_revenue").alias("gift_revenue"))
                .withColumn("total_revenue", (F.col("hotel_revenue") + F.col("gift_revenue")).cast(TOTAL))
                .where(F.col("total_revenue") > 0))
    return top_n(combined, [F.col("total_revenue").desc(), F.col("property_name").asc()], n)


def gift_category_revenue(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Gift revenue and lines sold per product category in range and property list."""
    r = resolve_range(wh, f)
    rows = r.applies(wh.fact_gift_shop_sales)
    if f.names:
        rows = rows.join(_named_ids(wh, f.names).select("property_id"), "property_id", "left_semi")
    per_product = rows.groupBy("product_id").agg(F.sum("line_total").alias("rev"),
                                                 F.count(F.lit(1)).alias("n"))
    cats = wh.gift_products().select("product_id", F.coalesce("category", F.lit("Uncategorized"))
                                     .alias("category"))
    return (per_product.join(cats, "product_id").groupBy("category")
            .agg(total("rev").alias("revenue"), F.sum("n").cast("long").alias("items_sold"))
            .orderBy(F.col("revenue").desc(), "category"))


def amenities_vs_revenue(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Distinct amenities and hotel revenue per (name, revenue) group with revenue above 0."""
    r = resolve_range(wh, f)
    rev = r.revenue(wh.fact_revenue).groupBy("property_id").agg(total("line_total").alias("revenue"))
    per_id = rev.join(_named_ids(wh, ()), "property_id")
    amen = wh.fact_property_amenity.select("property_id", "amenity_id")
    return (per_id.join(amen, "property_id", "left")
            .groupBy("property_name", "revenue")
            .agg(F.countDistinct("amenity_id").alias("amenity_count"))
            .where(F.col("revenue") > 0)
            .select("property_name", "amenity_count", "revenue")
            .orderBy(F.col("revenue").desc(), "property_name"))


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def checkin_heatmap(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Year-by-month check-in counts in range; months without check-ins are 0.

    The twelve month columns are fixed, so the pivot needs no pass to
    discover its values.
    """
    r = resolve_range(wh, f)
    rows = r.applies(wh.fact_checkin).select(key_year("date_key").alias("yr"),
                                             key_month("date_key").alias("mo"))
    wide = rows.groupBy("yr").pivot("mo", list(range(1, 13))).count()
    return wide.select("yr", *[F.coalesce(F.col(str(m)), F.lit(0)).cast("long").alias(name)
                               for m, name in zip(range(1, 13), MONTH_COLUMNS)]).orderBy("yr")


# -------------------------------------------------------------- refresh

DATASETS = {
    "revenue_date_bounds": lambda wh, f: revenue_date_bounds(wh),
    "property_names": lambda wh, f: property_names(wh),
    "kpi_revenue": kpi_revenue,
    "kpi_checkins": kpi_checkins,
    "kpi_yoy_revenue": kpi_yoy_revenue,
    "revenue_trend": revenue_trend,
    "payment_mix": payment_mix,
    "top_properties": top_properties,
    "kpi_payroll": kpi_payroll,
    "labor_cost_by_property": labor_cost_by_property,
    "top_checkins_by_day_type": top_checkins_by_day_type,
    "kpi_gift_share": kpi_gift_share,
    "top_hotel_vs_gift": top_hotel_vs_gift,
    "gift_category_revenue": gift_category_revenue,
    "amenities_vs_revenue": amenities_vs_revenue,
    "checkin_heatmap": checkin_heatmap,
}


def dashboard_snapshot(wh, f: ReportFilter = ReportFilter()) -> DataFrame:
    """Every dashboard dataset for one filter setting, stacked as JSON rows.

    The date range is resolved once, to literal keys, so every dataset
    filters with the same pushed-down predicate. One row per dataset row:
    ``dataset`` names it and ``payload`` holds the row as JSON.
    """
    if f.start_key is None or f.end_key is None:
        b = revenue_key_bounds(wh).first()
        f = f.with_dates(f.start_date or _key_to_iso(b["first_key"]),
                         f.end_date or _key_to_iso(b["last_key"]))
    parts = []
    for name, build in DATASETS.items():
        df = build(wh, f)
        parts.append(df.select(F.lit(name).alias("dataset"),
                               F.to_json(F.struct(*df.columns)).alias("payload")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_to_iso(key):
    if key is None:
        return None
    return f"{key // 10000:04d}-{key // 100 % 100:02d}-{key % 100:02d}"


# ------------------------------------------------------------ reference SQL
# Each dataset with its default range (the revenue date bounds), all
# properties and n = 10, in DuckDB SQL over the source tables.

_BOUNDS = """,
bounds AS (SELECT min(date_key) AS lo, max(date_key) AS hi FROM fact_revenue
           WHERE date_key BETWEEN 20200101 AND 20301231)
"""

REVENUE_DATE_BOUNDS_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """
SELECT make_date(lo // 10000, lo // 100 % 100, lo % 100) AS first_date,
       make_date(hi // 10000, hi // 100 % 100, hi % 100) AS last_date FROM bounds
"""

PROPERTY_NAMES_SQL = "SELECT DISTINCT name FROM hotel"

KPI_REVENUE_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """
SELECT CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS total_transactions
FROM fact_revenue, bounds WHERE date_key BETWEEN lo AND hi
"""

KPI_CHECKINS_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """
SELECT CAST(COUNT(*) AS BIGINT) AS total_checkins FROM fact_checkin, bounds
WHERE date_key BETWEEN lo AND hi
"""

KPI_YOY_REVENUE_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """,
y AS (
  SELECT CAST(hi // 10000 AS INTEGER) AS current_year,
         CAST(COALESCE(SUM(CASE WHEN date_key // 10000 = hi // 10000 THEN line_total END), 0)
              AS DECIMAL(38,2)) AS current_revenue,
         CAST(COALESCE(SUM(CASE WHEN date_key // 10000 = hi // 10000 - 1 THEN line_total END), 0)
              AS DECIMAL(38,2)) AS prior_revenue
  FROM bounds LEFT JOIN fact_revenue ON date_key BETWEEN lo AND hi
  GROUP BY hi
)
SELECT current_year, current_revenue, prior_revenue,
       CAST(current_revenue - prior_revenue AS DECIMAL(38,2)) AS difference,
       CASE WHEN prior_revenue = 0 THEN 0.0
            ELSE CAST(current_revenue - prior_revenue AS DOUBLE) / CAST(prior_revenue AS DOUBLE) * 100
       END AS pct_change
FROM y
"""

REVENUE_TREND_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """
SELECT CAST(date_key // 10000 AS INTEGER) AS yr, CAST(date_key // 100 % 100 AS INTEGER) AS mo,
       printf('%04d-%02d', date_key // 10000, date_key // 100 % 100) AS period,
       CAST(SUM(line_total) AS DECIMAL(38,2)) AS revenue
FROM fact_revenue, bounds WHERE date_key BETWEEN lo AND hi GROUP BY 1, 2, 3
"""

PAYMENT_MIX_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """
SELECT payment_method, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(line_total) AS DECIMAL(38,2)) AS revenue
FROM fact_revenue, bounds WHERE date_key BETWEEN lo AND hi GROUP BY 1
"""

TOP_PROPERTIES_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """,
per_name AS (
  SELECT h.name AS property_name, CAST(SUM(r.line_total) AS DECIMAL(38,2)) AS revenue
  FROM fact_revenue r JOIN hotel h ON h.id = r.property_id, bounds
  WHERE r.date_key BETWEEN lo AND hi GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, property_name) AS INTEGER) AS rank,
       property_name, revenue
FROM per_name ORDER BY revenue DESC, property_name LIMIT 10
"""

KPI_PAYROLL_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """,
p AS (SELECT CAST(COALESCE(SUM(gross_pay), 0) AS DECIMAL(38,2)) / 100 AS total_payroll,
             CAST(COUNT(DISTINCT employee_id) AS BIGINT) AS employee_count
      FROM fact_payroll, bounds WHERE date_key BETWEEN lo AND hi),
r AS (SELECT COALESCE(SUM(line_total), 0) AS revenue FROM fact_revenue, bounds
      WHERE date_key BETWEEN lo AND hi)
SELECT CAST(total_payroll AS DECIMAL(38,2)) AS total_payroll, employee_count,
       CASE WHEN revenue <= 0 THEN 0.0
            ELSE CAST(total_payroll AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS labor_pct
FROM p, r
"""

LABOR_COST_BY_PROPERTY_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """,
rev AS (SELECT property_id, SUM(line_total) AS revenue FROM fact_revenue, bounds
        WHERE date_key BETWEEN lo AND hi GROUP BY 1),
pay AS (SELECT property_id, SUM(gross_pay) AS cents FROM fact_payroll, bounds
        WHERE date_key BETWEEN lo AND hi GROUP BY 1),
g AS (
  SELECT * FROM (
    SELECT h.name AS property_name, CAST(rev.revenue AS DECIMAL(38,2)) AS revenue,
           CAST(SUM(COALESCE(pay.cents, 0)) AS DECIMAL(38,2)) / 100 AS payroll
    FROM rev JOIN hotel h ON h.id = rev.property_id LEFT JOIN pay ON pay.property_id = rev.property_id
    GROUP BY h.name, rev.revenue
  ) WHERE revenue > 0
)
SELECT property_name, CAST(payroll AS DECIMAL(38,2)) AS payroll, revenue,
       round_even(CAST(payroll AS DOUBLE) / CAST(revenue AS DOUBLE) * 100, 2) AS labor_pct
FROM g
ORDER BY CAST(payroll AS DOUBLE) / CAST(revenue AS DOUBLE) DESC, property_name, revenue LIMIT 10
"""

TOP_CHECKINS_BY_DAY_TYPE_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """,
c AS (
  SELECT h.name AS property_name,
         CASE WHEN dayofweek(make_date(date_key // 10000, date_key // 100 % 100, date_key % 100))
                   IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
  FROM fact_checkin f JOIN hotel h ON h.id = f.property_id, bounds
  WHERE date_key BETWEEN lo AND hi
),
top AS (SELECT property_name FROM c GROUP BY 1 ORDER BY COUNT(*) DESC, property_name LIMIT 10)
SELECT t.property_name, d.day_type,
       CAST((SELECT COUNT(*) FROM c WHERE c.property_name = t.property_name AND c.day_type = d.day_type)
            AS BIGINT) AS checkin_count
FROM top t, (VALUES ('Weekend'), ('Weekday')) d(day_type)
"""

KPI_GIFT_SHARE_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """,
g AS (SELECT CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(38,2)) AS gift_revenue
      FROM fact_gift_shop_sales, bounds WHERE date_key BETWEEN lo AND hi),
h AS (SELECT CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(38,2)) AS hotel_revenue
      FROM fact_revenue, bounds WHERE date_key BETWEEN lo AND hi)
SELECT gift_revenue, hotel_revenue,
       CASE WHEN hotel_revenue = 0 THEN 0.0
            ELSE CAST(gift_revenue AS DOUBLE) / CAST(hotel_revenue AS DOUBLE) * 100 END AS gift_pct
FROM g, h
"""

TOP_HOTEL_VS_GIFT_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """,
hr AS (SELECT h.name AS property_name, SUM(r.line_total) AS v
       FROM fact_revenue r JOIN hotel h ON h.id = r.property_id, bounds
       WHERE r.date_key BETWEEN lo AND hi GROUP BY 1),
gr AS (SELECT h.name AS property_name, SUM(g.line_total) AS v
       FROM fact_gift_shop_sales g JOIN hotel h ON h.id = g.property_id, bounds
       WHERE g.date_key BETWEEN lo AND hi GROUP BY 1),
n AS (SELECT DISTINCT name AS property_name FROM hotel),
j AS (SELECT n.property_name, CAST(COALESCE(hr.v, 0) AS DECIMAL(38,2)) AS hotel_revenue,
             CAST(COALESCE(gr.v, 0) AS DECIMAL(38,2)) AS gift_revenue
      FROM n LEFT JOIN hr USING (property_name) LEFT JOIN gr USING (property_name))
SELECT property_name, hotel_revenue, gift_revenue,
       CAST(hotel_revenue + gift_revenue AS DECIMAL(38,2)) AS total_revenue
FROM j WHERE hotel_revenue + gift_revenue > 0
ORDER BY total_revenue DESC, property_name LIMIT 10
"""

GIFT_CATEGORY_REVENUE_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """
SELECT COALESCE(p.category, 'Uncategorized') AS category,
       CAST(SUM(g.line_total) AS DECIMAL(38,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS items_sold
FROM fact_gift_shop_sales g JOIN gift_product p ON p.id = g.product_id, bounds
WHERE g.date_key BETWEEN lo AND hi GROUP BY 1
"""

AMENITIES_VS_REVENUE_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """,
rev AS (SELECT property_id, CAST(SUM(line_total) AS DECIMAL(38,2)) AS revenue
        FROM fact_revenue, bounds WHERE date_key BETWEEN lo AND hi GROUP BY 1)
SELECT h.name AS property_name, CAST(COUNT(DISTINCT a.amenity_id) AS BIGINT) AS amenity_count,
       rev.revenue
FROM rev JOIN hotel h ON h.id = rev.property_id
LEFT JOIN fact_property_amenity a ON a.property_id = rev.property_id
GROUP BY h.name, rev.revenue HAVING rev.revenue > 0
"""

CHECKIN_HEATMAP_SQL = "WITH " + WAREHOUSE_FACTS_SQL + _BOUNDS + """,
c AS (SELECT date_key // 10000 AS yr, date_key // 100 % 100 AS mo FROM fact_checkin, bounds
      WHERE date_key BETWEEN lo AND hi)
SELECT CAST(yr AS INTEGER) AS yr,
""" + ",\n".join(
    f"       CAST(COUNT(*) FILTER (WHERE mo = {m}) AS BIGINT) AS m{m:02d}" for m in range(1, 13)
) + "\nFROM c GROUP BY yr\n"
