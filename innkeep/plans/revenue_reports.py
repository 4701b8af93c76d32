"""Where revenue comes from and where it gets lost: rooms, gift baskets, and bills against facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import key_month, key_year
from innkeep.operators.partitions import spread
from innkeep.plans.facts import FACT_GIFT_SHOP_SALES_SQL, FACT_REVENUE_SQL
from innkeep.plans.source_reports import ROOM_NIGHT_PREFIX

AMOUNT = "decimal(38,2)"


def _sum(value: Column | str) -> Column:
    """An exact sum of amounts, 0 over no rows."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(AMOUNT)


def revenue_reconciliation(folio: DataFrame, folio_line: DataFrame, hotel: DataFrame, guest: DataFrame,
                           fact_revenue: DataFrame) -> DataFrame:
    """Per month: billed amounts, the sum of their lines, and what of it reached the revenue fact.

    Lines are summed per bill before they meet the bills. Lines without a bill form a row without
    a month.
    """
    lines = folio_line.groupBy(F.col("transaction_id").alias("id")).agg(
        _sum(F.col("amount_per") * F.col("quantity")).alias("line_amount"))
    bills = (folio.select("id", "hotel_id", "customer_id", "amount", F.year("transaction_date").alias("yr"),
                          F.month("transaction_date").alias("mo"), F.lit(1).alias("bill"))
             .join(hotel.select(F.col("id").alias("hotel_id"), F.lit(True).alias("at_hotel")), "hotel_id", "left")
             .join(guest.select(F.col("id").alias("customer_id"), F.lit(True).alias("by_guest")),
                   "customer_id", "left"))
    line_amount = F.coalesce("line_amount", F.lit(0).cast(AMOUNT))
    no_hotel = F.col("bill").isNotNull() & F.col("at_hotel").isNull()
    no_guest = F.col("at_hotel").isNotNull() & F.col("by_guest").isNull()
    monthly = bills.join(lines, "id", "full").groupBy("yr", "mo").agg(
        F.count("bill").alias("bills"), _sum("amount").alias("header_amount"),
        _sum("line_amount").alias("line_amount"),
        F.count_if(F.col("amount") != line_amount).alias("mismatched_bills"),
        _sum(F.when(no_hotel, line_amount)).alias("unknown_hotel_amount"),
        _sum(F.when(no_guest, line_amount)).alias("unknown_guest_amount"))
    loaded = fact_revenue.groupBy(F.floor(F.col("date_key") / 10000).cast("int").alias("yr"),
                                  (F.floor(F.col("date_key") / 100) % 100).cast("int").alias("mo")).agg(
        _sum("line_total").alias("loaded_amount"))
    return monthly.join(loaded, ["yr", "mo"], "left").select(
        "yr", "mo", "bills", "header_amount", "line_amount",
        (F.col("header_amount") - F.col("line_amount")).cast(AMOUNT).alias("adjustment"), "mismatched_bills",
        "unknown_hotel_amount", "unknown_guest_amount",
        F.coalesce("loaded_amount", F.lit(0)).cast(AMOUNT).alias("loaded_amount")).orderBy("yr", "mo")


REVENUE_RECONCILIATION_SQL = "WITH f AS (" + FACT_REVENUE_SQL + """),
l AS (SELECT transaction_id AS id, SUM(amount_per * quantity) AS s FROM folio_line GROUP BY 1),
b AS (SELECT year(transaction_date) AS yr, month(transaction_date) AS mo, amount, COALESCE(s, 0) AS s,
             hotel_id IN (SELECT id FROM hotel) AS h, customer_id IN (SELECT id FROM guest) AS g
      FROM folio LEFT JOIN l USING (id)),
m AS (SELECT yr, mo, COUNT(*) AS bills, SUM(amount) AS header_amount, SUM(s) AS line_amount,
             COUNT(*) FILTER (amount <> s) AS mismatched_bills,
             COALESCE(SUM(s) FILTER (h IS NOT TRUE), 0) AS unknown_hotel_amount,
             COALESCE(SUM(s) FILTER (h AND g IS NOT TRUE), 0) AS unknown_guest_amount,
             COALESCE((SELECT SUM(line_total) FROM f WHERE date_key // 100 = yr * 100 + mo), 0) AS loaded_amount
      FROM b GROUP BY yr, mo)
SELECT *, header_amount - line_amount AS adjustment FROM m
UNION ALL
SELECT NULL, NULL, 0, 0, SUM(s), 0, 0, 0, 0, -SUM(s) FROM l WHERE id NOT IN (SELECT id FROM folio)
HAVING COUNT(*) > 0
"""


def room_performance(wh, property_rooms: DataFrame) -> DataFrame:
    """Occupancy, average daily rate and revenue per available room, per hotel and month."""
    month = (F.floor(F.col("date_key") / 10000) * 12 + F.floor(F.col("date_key") / 100) % 100 - 1).cast("int")
    sold = (wh.fact_revenue.where(F.col("description").startswith(ROOM_NIGHT_PREFIX))
            .groupBy("property_id", month.alias("month"))
            .agg(F.sum("quantity").alias("nights"), _sum("line_total").alias("revenue"))
            .groupBy("property_id").agg(
                F.map_from_entries(F.collect_list(F.struct("month", F.struct("nights", "revenue")))).alias("sold"),
                F.min("month").alias("lo"), F.max("month").alias("hi")))
    rooms = property_rooms.groupBy("property_id").agg(F.sum("count").alias("rooms"))
    # One row per hotel, so a window over all of them is small.
    chain = Window.partitionBy()
    hotels = (wh.properties().select("property_id").join(rooms, "property_id", "left")
              .join(sold, "property_id", "left")
              .select("property_id", F.coalesce("rooms", F.lit(0).cast("long")).alias("rooms"), "sold",
                      F.sequence(F.min("lo").over(chain), F.max("hi").over(chain)).alias("months")))
    rows = hotels.select("property_id", "rooms", "sold", F.explode("months").alias("month"))
    of_month = F.try_element_at("sold", F.col("month"))
    first = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    filled = rows.select(
        "property_id", F.year(first).alias("yr"), F.month(first).alias("mo"), "rooms",
        (F.col("rooms") * F.dayofmonth(F.last_day(first))).alias("nights_available"),
        F.coalesce(of_month["nights"], F.lit(0).cast("long")).alias("nights_sold"),
        F.coalesce(of_month["revenue"], F.lit(0)).cast(AMOUNT).alias("room_revenue"))

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))

    return filled.select(
        "*", share("nights_sold", "nights_available").alias("occupancy"),
        share("room_revenue", "nights_sold").alias("adr"),
        share("room_revenue", "nights_available").alias("revpar")).orderBy("property_id", "yr", "mo")


ROOM_PERFORMANCE_SQL = "WITH f AS (" + FACT_REVENUE_SQL + """),
n AS (SELECT property_id, make_date(date_key // 10000, date_key // 100 % 100, 1) AS m,
             SUM(quantity) AS nights, SUM(line_total) AS revenue
      FROM f WHERE starts_with(description, 'Room Night - ') GROUP BY 1, 2),
c AS (SELECT CAST(unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM n),
r AS (SELECT property_id, SUM("count") AS rooms FROM property_rooms GROUP BY 1),
t AS (SELECT hotel.id AS property_id, year(c.m) AS yr, month(c.m) AS mo, COALESCE(rooms, 0) AS rooms,
             COALESCE(rooms, 0) * day(last_day(c.m)) AS nights_available, COALESCE(nights, 0) AS nights_sold,
             COALESCE(revenue, 0) AS room_revenue
      FROM hotel CROSS JOIN c LEFT JOIN r ON r.property_id = hotel.id
      LEFT JOIN n ON n.property_id = hotel.id AND n.m = c.m)
SELECT *, nights_sold / NULLIF(nights_available, 0) AS occupancy,
       CAST(room_revenue AS DOUBLE) / NULLIF(nights_sold, 0) AS adr,
       CAST(room_revenue AS DOUBLE) / NULLIF(nights_available, 0) AS revpar
FROM t
"""


def gift_pairs(wh) -> DataFrame:
    """Gift products bought in one order, and how much more often than chance (``lift``).

    A basket is the set of products of one order, which is no longer than its document.
    """
    baskets = wh.fact_gift_shop_sales.groupBy("transaction_id").agg(F.collect_set("product_id").alias("products"))
    pairs = (baskets.select("products", F.explode("products").alias("product_a"))
             .select("product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a")))
                     .alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders")))
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"))
    everything = baskets.agg(F.count(F.lit(1))).scalar()
    return (pairs.join(orders.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")),
                       "product_a")
            .join(orders.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")),
                  "product_b")
            .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b",
                    (F.col("pair_orders").cast("double") * everything
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


GIFT_PAIRS_SQL = "WITH f AS (" + FACT_GIFT_SHOP_SALES_SQL + """),
b AS (SELECT DISTINCT transaction_id, product_id FROM f),
o AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_orders
      FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, pair_orders, oa.n AS orders_a, ob.n AS orders_b,
       pair_orders * (SELECT COUNT(DISTINCT transaction_id) FROM b) / (oa.n * ob.n) AS lift
FROM p JOIN o oa ON oa.product_id = product_a JOIN o ob ON ob.product_id = product_b
"""


# ------------------------------------------------------------------- cube

CUBE_TIMES, CUBE_PLACES, CUBE_PAYMENTS = (
    ([], ["yr"], ["yr", "mo"]), ([], ["state"], ["state", "property_id"]), ([], ["payment_method"]))
CUBE_LEVELS = ["yr", "mo", "state", "property_id", "payment_method"]


def revenue_cube(wh) -> DataFrame:
    """Bills, distinct guests and revenue at every level of time, place and payment method.

    A column is null where the row covers all its values. Bills and revenue add up, since a bill
    has one month, hotel and payment method, so lines are first reduced to a row for each guest
    and finest group. Guests do not add up; from those few rows each level counts them anew.
    """
    bills = wh.fact_revenue.groupBy("transaction_id", "date_key", "property_id", "customer_id",
                                    "payment_method").agg(F.sum("line_total").alias("revenue"))
    finest = bills.groupBy(key_year("date_key").alias("yr"), key_month("date_key").alias("mo"), "property_id",
                           "payment_method", "customer_id").agg(F.count("*").alias("bills"),
                                                                F.sum("revenue").alias("revenue"))
    finest = finest.join(wh.properties().select("property_id", "state"), "property_id")
    # With all rows of a guest in one task, the guest's groups form there at every level, so that the
    # many rows between the two steps are never shuffled. A guest has one row for each finest group.
    finest = spread(finest, "customer_id")
    levels = [(*t, *p, *m) for t in CUBE_TIMES for p in CUBE_PLACES for m in CUBE_PAYMENTS]
    groups = F.array(*(F.struct(F.lit(i).alias("level"), *(
        F.when(F.lit(c in kept), F.col(c)).alias(c) for c in CUBE_LEVELS)) for i, kept in enumerate(levels)))
    guests = (finest.select("customer_id", "bills", "revenue", F.explode(groups).alias("group"))
              .select("group.*", "customer_id", "bills", "revenue")
              .groupBy("level", *CUBE_LEVELS, "customer_id")
              .agg(F.sum("bills").alias("bills"), F.sum("revenue").alias("revenue")))
    return guests.groupBy("level", *CUBE_LEVELS).agg(
        F.sum("bills").alias("bills"), F.count("*").alias("guests"), _sum("revenue").alias("revenue")).drop("level")


REVENUE_CUBE_SQL = f"""
WITH r AS ({FACT_REVENUE_SQL})
SELECT CAST(r.date_key // 10000 AS INTEGER) AS yr, CAST(r.date_key // 100 % 100 AS INTEGER) AS mo, h.state,
       r.property_id, r.payment_method, COUNT(DISTINCT r.transaction_id) AS bills,
       COUNT(DISTINCT r.customer_id) AS guests, CAST(SUM(r.line_total) AS DECIMAL(38,2)) AS revenue
FROM r JOIN hotel h ON h.id = r.property_id
GROUP BY ROLLUP (yr, mo), ROLLUP (h.state, r.property_id), ROLLUP (r.payment_method)
"""
