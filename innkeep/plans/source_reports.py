"""Discovery reports on the raw hotel tables.

These read the source tables directly, without the warehouse: monthly card
revenue, revenue per product, monthly check-ins, guest spend, room prices
and payment-method usage. Each aggregates before joining to hotels or
guests, so the join sees one row per group instead of one per bill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.money import TOTAL
from innkeep.plans.facts import CHECKIN_CODE

# Card brands of the card-revenue report.
CARD_METHODS = ("American", "Discover")
# Bill lines for a room night are described as this prefix plus the room type.
ROOM_NIGHT_PREFIX = "Room Night - "


def monthly_card_revenue(folio: DataFrame, hotel: DataFrame,
                         methods: Sequence[str] = CARD_METHODS) -> DataFrame:
    """Bill revenue per hotel name and month for the given payment methods.

    Bills are summed per hotel id and month first; hotels sharing a name
    then merge in a second, much smaller aggregate.
    """
    per_hotel = (folio.where(F.col("payment_method").isin(list(methods)))
                 .groupBy(F.col("hotel_id").alias("id"),
                          F.year("transaction_date").alias("yr"),
                          F.month("transaction_date").alias("mo"))
                 .agg(F.sum("amount").alias("amount")))
    return (per_hotel.join(hotel.select("id", F.col("name").alias("property_name")), "id")
            .groupBy("property_name", "yr", "mo")
            .agg(F.sum("amount").cast(TOTAL).alias("total_revenue"))
            .orderBy("yr", "mo", F.col("total_revenue").desc(), "property_name"))


MONTHLY_CARD_REVENUE_SQL = """
SELECT h.name AS property_name,
       CAST(year(f.transaction_date) AS INTEGER) AS yr,
       CAST(month(f.transaction_date) AS INTEGER) AS mo,
       CAST(SUM(f.amount) AS DECIMAL(38,2)) AS total_revenue
FROM folio f JOIN hotel h ON f.hotel_id = h.id
WHERE f.payment_method IN ('American', 'Discover')
GROUP BY 1, 2, 3
"""


def revenue_by_product(folio_line: DataFrame) -> DataFrame:
    """Line revenue per exact description over every line, largest first."""
    return (folio_line.groupBy("description")
            .agg(F.sum(F.col("amount_per") * F.col("quantity")).cast(TOTAL).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), "description"))


REVENUE_BY_PRODUCT_SQL = """
SELECT description, CAST(SUM(amount_per * quantity) AS DECIMAL(38,2)) AS total_revenue
FROM folio_line GROUP BY description
"""


def monthly_checkins(stay_event: DataFrame, hotel: DataFrame) -> DataFrame:
    """Distinct check-in events per hotel name and month; guests are not checked."""
    events = (stay_event.where(F.col("event_code") == CHECKIN_CODE)
              .select("id", "property_id", "event_date").distinct())
    per_hotel = (events.groupBy(F.col("property_id").alias("id"), F.year("event_date").alias("yr"),
                                F.month("event_date").alias("mo"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_hotel.join(hotel.select("id", F.col("name").alias("property_name")), "id")
            .groupBy("property_name", "yr", "mo")
            .agg(F.sum("n").cast("long").alias("checkin_count"))
            .orderBy("yr", "mo", F.col("checkin_count").desc(), "property_name"))


MONTHLY_CHECKINS_SQL = """
SELECT h.name AS property_name, CAST(year(e.event_date) AS INTEGER) AS yr,
       CAST(month(e.event_date) AS INTEGER) AS mo, CAST(COUNT(*) AS BIGINT) AS checkin_count
FROM (SELECT DISTINCT id, property_id, event_date FROM stay_event WHERE event_code = 'checkin') e
JOIN hotel h ON h.id = e.property_id
GROUP BY 1, 2, 3
"""


def customer_spend(folio: DataFrame, guest: DataFrame) -> DataFrame:
    """Total bill amount per guest with at least one bill, largest spender first.

    Bills are summed per guest id before the join, so the house account's
    many bills become one row ahead of the shuffle.
    """
    spend = folio.groupBy(F.col("customer_id").alias("id")).agg(F.sum("amount").alias("total_spent"))
    return (spend.join(guest.select("id", "first_name", "last_name"), "id")
            .select(F.col("id").alias("customer_id"), "first_name", "last_name",
                    F.col("total_spent").cast(TOTAL).alias("total_spent"))
            .orderBy(F.col("total_spent").desc(), "customer_id"))


CUSTOMER_SPEND_SQL = """
SELECT g.id AS customer_id, g.first_name, g.last_name,
       CAST(SUM(f.amount) AS DECIMAL(38,2)) AS total_spent
FROM folio f JOIN guest g ON g.id = f.customer_id
GROUP BY g.id, g.first_name, g.last_name
"""


def payment_method_usage(folio: DataFrame) -> DataFrame:
    """Bill count, total and mean amount per payment method, most used first."""
    return (folio.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount").cast(TOTAL).alias("total_amount"))
            .withColumn("avg_amount",
                        F.col("total_amount").cast("double") / F.col("transaction_count"))
            .orderBy(F.col("transaction_count").desc(), "payment_method"))


PAYMENT_METHOD_USAGE_SQL = """
SELECT payment_method, CAST(COUNT(*) AS BIGINT) AS transaction_count,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS avg_amount
FROM folio GROUP BY payment_method
"""


def avg_room_price(room_type: DataFrame, property_rooms: DataFrame) -> DataFrame:
    """Mean listed price per room type, each listing counted once whatever its number of rooms.

    Types with the same description are one.
    """
    return (property_rooms.join(room_type.select(F.col("id").alias("room_type_id"), F.col(
                "description").alias("room_type")), "room_type_id")
            .groupBy("room_type")
            .agg((F.sum("price").cast("double") / F.count(F.lit(1))).alias("average_price"))
            .orderBy(F.col("average_price").desc(), "room_type"))


AVG_ROOM_PRICE_SQL = """
SELECT t.description AS room_type, CAST(SUM(p.price) AS DOUBLE) / COUNT(*) AS average_price
FROM property_rooms p JOIN room_type t ON t.id = p.room_type_id
GROUP BY t.description
"""
