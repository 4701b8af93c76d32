"""The five facts of the star schema, and the gift-sale reject list.

Facts carry natural ids (bill line, bill, property, guest, ...) plus the
``yyyyMMdd`` date key; rows whose references resolve to nothing are left
out. Reference checks are semi-joins against the referenced table: small
tables (hotels, shops, products) go out as broadcasts once Spark has checked
their size, large ones (guests) are shuffled, with adaptive execution
splitting hot keys such as the house account.

Each builder accepts ``since``: only rows dated strictly after that mark are
built, which is how incremental loads extend a fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.dates import date_key
from innkeep.functions.money import to_cents
from innkeep.operators.partitions import spread, tasks_for

FACT_REVENUE_COLUMNS = ["line_id", "transaction_id", "date_key", "property_id", "customer_id",
                        "description", "amount_per", "quantity", "line_total", "payment_method"]
FACT_CHECKIN_COLUMNS = ["event_id", "date_key", "property_id", "customer_id", "event_code"]
FACT_GIFT_COLUMNS = ["transaction_id", "line_no", "date_key", "property_id", "shop_id", "product_id",
                     "sale_amount", "quantity", "line_total", "payment_method", "payment_status"]
FACT_PAYROLL_COLUMNS = ["payroll_id", "date_key", "property_id", "employee_id", "pay_period_start",
                        "pay_period_end", "hours_regular", "hours_overtime", "gross_pay", "federal_tax",
                        "state_tax", "social_security", "medicare", "net_pay", "total_deductions"]
FACT_PROPERTY_AMENITY_COLUMNS = ["property_id", "amenity_id"]
GIFT_REJECT_COLUMNS = ["transaction_id", "line_no", "reason"]

# Event code of a check-in; compared exactly, so variants are not check-ins.
CHECKIN_CODE = "checkin"


def _ids(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull())


def _since(df: DataFrame, col: str, since: dt.datetime | dt.date | None,
           until: dt.datetime | dt.date | None = None) -> DataFrame:
    if since is not None:
        df = df.where(F.col(col) > F.lit(since))
    if until is not None:
        df = df.where(F.col(col) <= F.lit(until))
    return df


def revenue_bills(folio: DataFrame, hotel: DataFrame, guest: DataFrame) -> DataFrame:
    """Bills that name a known hotel and a known guest."""
    bills = folio.select(
        F.col("id").alias("transaction_id"), "transaction_date",
        F.col("hotel_id").alias("property_id"), "customer_id", "payment_method")
    return (bills
            .join(_ids(hotel, "id", "property_id"), "property_id", "left_semi")
            .join(_ids(guest, "id", "customer_id"), "customer_id", "left_semi"))


def fact_revenue(folio: DataFrame, folio_line: DataFrame, hotel: DataFrame, guest: DataFrame,
                 since: dt.datetime | None = None, until: dt.datetime | None = None,
                 with_source_ts: bool = False) -> DataFrame:
    """One row per bill line whose bill names a known hotel and a known guest.

    Bills are filtered first (the mark reaches the scan as a pushed filter),
    reduced to resolvable ones, and only then joined to their lines, so the
    line shuffle carries no row that would be dropped afterwards.
    ``with_source_ts`` keeps the bill timestamp as ``transaction_ts``.
    """
    bills = spread(revenue_bills(_since(folio, "transaction_date", since, until), hotel, guest), "transaction_id",
                   tasks=tasks_for(folio_line))
    lines = folio_line.select("transaction_id", F.col("id").alias("line_id"), "quantity", "amount_per",
                              "description")
    extra = [F.col("transaction_date").alias("transaction_ts")] if with_source_ts else []
    return lines.join(bills, "transaction_id").select(
        "line_id", "transaction_id",
        date_key("transaction_date").alias("date_key"),
        "property_id", "customer_id", "description", "amount_per", "quantity",
        (F.col("amount_per") * F.col("quantity")).alias("line_total"),
        "payment_method", *extra,
    )


def fact_checkin(stay_event: DataFrame, hotel: DataFrame, guest: DataFrame,
                 since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """One row per distinct check-in event at a known hotel by a known guest."""
    events = (_since(stay_event, "event_date", since, until)
              .where(F.col("event_code") == CHECKIN_CODE)
              .select("id", "customer_id", "event_code", "property_id", "event_date"))
    # Copies of an event are identical rows; collapsing them first shuffles by
    # event id, which no hot guest can skew. The guest check after it then
    # stays free for adaptive execution to split a hot guest's partition. What
    # is joined by event id later finds the events dealt by it already.
    events = (spread(events, "id", tasks=tasks_for(stay_event)).distinct()
              .join(_ids(hotel, "id", "property_id"), "property_id", "left_semi")
              .join(_ids(guest, "id", "customer_id"), "customer_id", "left_semi"))
    return events.select(
        F.col("id").alias("event_id"), date_key("event_date").alias("date_key"),
        "property_id", "customer_id", "event_code")


def fact_payroll(paycheck: DataFrame, staff: DataFrame, hotel: DataFrame,
                 since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """One row per paycheck at a known hotel for a known employee.

    The property is where the hours were worked, not the employee's home.
    """
    checks = _since(paycheck, "pay_date", since, until)
    checks = (checks
              .join(_ids(hotel, "id", "property_id"), "property_id", "left_semi")
              .join(_ids(staff, "id", "employee_id"), "employee_id", "left_semi"))
    return checks.select(
        F.col("id").alias("payroll_id"), date_key("pay_date").alias("date_key"),
        "property_id", "employee_id", "pay_period_start", "pay_period_end",
        "hours_regular", "hours_overtime", "gross_pay", "federal_tax", "state_tax",
        "social_security", "medicare", "net_pay",
        (F.col("federal_tax") + F.col("state_tax") + F.col("social_security")
         + F.col("medicare")).alias("total_deductions"),
    )


def fact_property_amenity(hotel_amenity: DataFrame, hotel: DataFrame,
                          existing: DataFrame | None = None) -> DataFrame:
    """Distinct (property, amenity) pairs at known hotels, minus pairs already loaded."""
    pairs = (hotel_amenity.select("property_id", "amenity_id")
             .join(_ids(hotel, "id", "property_id"), "property_id", "left_semi")
             .distinct())
    if existing is not None:
        pairs = pairs.join(existing.select("property_id", "amenity_id"),
                           ["property_id", "amenity_id"], "left_anti")
    return pairs


# ---------------------------------------------------------------- gift shop

def preferred_copy(df: DataFrame) -> F.Column:
    """The ordering key of an order document; among copies of one id the smallest wins.

    Payment status and method come first, then timestamp, store, total and
    line items, each with nulls first, so the choice is total and the same
    whichever order the copies arrive in.
    """
    return F.struct(
        F.col("payment.status").alias("status"), F.col("payment.method").alias("method"),
        F.col("timestamp").alias("timestamp"), F.col("store_id").alias("store_id"),
        F.col("total").alias("total"), F.col("line_items").alias("line_items"),
        F.col("payment").alias("payment"))


def unique_orders(gift_order: DataFrame) -> DataFrame:
    """One document per order id: the preferred copy (identical copies collapse).

    An aggregation rather than a window, so copies combine map-side before
    the shuffle and the same rule can run incrementally in a stream.
    """
    best = gift_order.groupBy("id").agg(F.min(preferred_copy(gift_order)).alias("_copy"))
    return best.select("id", F.col("_copy.store_id").alias("store_id"),
                       F.col("_copy.timestamp").alias("timestamp"), F.col("_copy.total").alias("total"),
                       F.col("_copy.payment").alias("payment"), F.col("_copy.line_items").alias("line_items"))


def product_by_name(gift_product: DataFrame) -> DataFrame:
    """One product per exact non-null name; among products sharing a name the highest id."""
    return (gift_product.where(F.col("name").isNotNull())
            .groupBy(F.col("name").alias("description"))
            .agg(F.max("id").alias("product_id")))


def new_orders(gift_order: DataFrame, since: dt.datetime | None, until: dt.datetime | None,
               loaded: DataFrame | None) -> DataFrame:
    """Unique orders dated in (since, until] whose id is not among the ``loaded`` ones.

    All copies of an order are weighed before its date counts. Without an upper bound, orders that
    have no timestamp are new until they are loaded.
    """
    def dated(df: DataFrame) -> DataFrame:
        if until is None and since is not None:
            return df.where((F.col("timestamp") > F.lit(since)) | F.col("timestamp").isNull())
        return _since(df, "timestamp", since, until)

    if since is not None or until is not None or loaded is not None:
        ids = dated(gift_order).select("id")
        if loaded is not None:
            ids = ids.join(loaded, "id", "left_anti")
        gift_order = gift_order.join(ids, "id", "left_semi")
    return dated(unique_orders(gift_order))


def placed_orders(gift_order: DataFrame, gift_shop: DataFrame, hotel: DataFrame,
                  since: dt.datetime | None = None, until: dt.datetime | None = None,
                  loaded: DataFrame | None = None) -> DataFrame:
    """Unique orders with their shop and property resolved and an order-level reason.

    ``reason`` is null for an order that can be loaded, else ``no_timestamp``,
    ``unknown_shop`` or ``unplaced_shop``, tested in that order.
    """
    orders = new_orders(gift_order, since, until, loaded)
    shops = gift_shop.select(F.col("id").alias("store_id"), F.col("located_at").alias("_located_at"),
                             F.lit(True).alias("_shop_found"))
    hotels = _ids(hotel, "id", "_located_at").withColumn("_hotel_found", F.lit(True))
    resolved = orders.join(shops, "store_id", "left").join(hotels, "_located_at", "left")
    reason = (F.when(F.col("timestamp").isNull(), F.lit("no_timestamp"))
              .when(F.col("_shop_found").isNull(), F.lit("unknown_shop"))
              .when(F.col("_hotel_found").isNull(), F.lit("unplaced_shop")))
    return resolved.withColumn("reason", reason)


def gift_lines(gift_order: DataFrame, gift_shop: DataFrame, gift_product: DataFrame, hotel: DataFrame,
               since: dt.datetime | None = None, until: dt.datetime | None = None,
               loaded: DataFrame | None = None) -> DataFrame:
    """Every line of the unique orders, with its product or the ``reason`` why it can't load.

    An order that can't load as a whole has one row, without a line number. Sales and rejects are
    both cut from this frame, so a load resolves its orders once.
    """
    orders = placed_orders(gift_order, gift_shop, hotel, since, until, loaded)
    whole = F.array(F.lit(None))
    lines = orders.select(
        "id", "timestamp", "store_id", "_located_at", "payment", "reason",
        F.posexplode(F.when(F.col("reason").isNull(), F.col("line_items")).otherwise(whole)).alias("_pos", "item"))
    named = lines.withColumn("description", F.col("item.description"))
    unknown = F.when(F.col("product_id").isNull(), F.lit("unknown_product"))
    return named.join(product_by_name(gift_product), "description", "left").select(
        "id", "timestamp", "store_id", "_located_at", "payment", "item", "product_id",
        F.when(F.col("reason").isNull(), F.col("_pos") + 1).cast("int").alias("line_no"),
        F.coalesce("reason", unknown).alias("reason"))


def sold_lines(lines: DataFrame, with_source_ts: bool = False) -> DataFrame:
    """The sales among ``gift_lines``; ``with_source_ts`` keeps the order timestamp as ``order_ts``."""
    sale_amount = to_cents("item.amount_per", default=0)
    quantity = F.coalesce(F.col("item.quantity"), F.lit(1)).cast("int")
    return lines.where(F.col("reason").isNull()).select(
        F.col("id").alias("transaction_id"), "line_no",
        date_key("timestamp").alias("date_key"),
        F.col("_located_at").alias("property_id"),
        F.col("store_id").alias("shop_id"),
        "product_id",
        sale_amount.alias("sale_amount"),
        quantity.alias("quantity"),
        (sale_amount * quantity).alias("line_total"),
        F.coalesce(F.col("payment.method"), F.lit("Unknown")).alias("payment_method"),
        F.coalesce(F.col("payment.status"), F.lit("Unknown")).alias("payment_status"),
        *([F.col("timestamp").alias("order_ts")] if with_source_ts else []),
    )


def rejected_lines(lines: DataFrame, with_source_ts: bool = False) -> DataFrame:
    """The rejects among ``gift_lines``; ``with_source_ts`` keeps the order timestamp as ``order_ts``."""
    return lines.where(F.col("reason").isNotNull()).select(
        F.col("id").alias("transaction_id"), "line_no", "reason",
        *([F.col("timestamp").alias("order_ts")] if with_source_ts else []))


def fact_gift_shop_sales(gift_order: DataFrame, gift_shop: DataFrame, gift_product: DataFrame,
                         hotel: DataFrame, since: dt.datetime | None = None,
                         until: dt.datetime | None = None, with_source_ts: bool = False,
                         loaded: DataFrame | None = None) -> DataFrame:
    """One row per line item of a placed order whose description names a product exactly."""
    return sold_lines(gift_lines(gift_order, gift_shop, gift_product, hotel, since, until, loaded),
                      with_source_ts)


def gift_rejects(gift_order: DataFrame, gift_shop: DataFrame, gift_product: DataFrame,
                 hotel: DataFrame, since: dt.datetime | None = None,
                 until: dt.datetime | None = None, with_source_ts: bool = False,
                 loaded: DataFrame | None = None) -> DataFrame:
    """Orders that cannot load (once each, no line number) and lines naming no product."""
    return rejected_lines(gift_lines(gift_order, gift_shop, gift_product, hotel, since, until, loaded),
                          with_source_ts)


# ----------------------------------------------------------- reference SQL
# Each fact stated in DuckDB SQL over the source tables, as an independent
# statement of what the builders above return.

FACT_REVENUE_SQL = """
SELECT l.id AS line_id, l.transaction_id,
       CAST(year(f.transaction_date) * 10000 + month(f.transaction_date) * 100
            + day(f.transaction_date) AS INTEGER) AS date_key,
       f.hotel_id AS property_id, f.customer_id, l.description, l.amount_per, l.quantity,
       CAST(l.amount_per * l.quantity AS DECIMAL(21,2)) AS line_total, f.payment_method
FROM folio_line l JOIN folio f ON l.transaction_id = f.id
WHERE f.hotel_id IN (SELECT id FROM hotel) AND f.customer_id IN (SELECT id FROM guest)
"""

FACT_CHECKIN_SQL = """
SELECT DISTINCT id AS event_id,
       CAST(year(event_date) * 10000 + month(event_date) * 100 + day(event_date) AS INTEGER) AS date_key,
       property_id, customer_id, event_code
FROM stay_event
WHERE event_code = 'checkin' AND property_id IN (SELECT id FROM hotel)
  AND customer_id IN (SELECT id FROM guest)
"""

FACT_PAYROLL_SQL = """
SELECT id AS payroll_id,
       CAST(year(pay_date) * 10000 + month(pay_date) * 100 + day(pay_date) AS INTEGER) AS date_key,
       property_id, employee_id, pay_period_start, pay_period_end, hours_regular, hours_overtime,
       gross_pay, federal_tax, state_tax, social_security, medicare, net_pay,
       federal_tax + state_tax + social_security + medicare AS total_deductions
FROM paycheck
WHERE property_id IN (SELECT id FROM hotel) AND employee_id IN (SELECT id FROM staff)
"""

FACT_PROPERTY_AMENITY_SQL = """
SELECT DISTINCT property_id, amenity_id FROM hotel_amenity
WHERE property_id IN (SELECT id FROM hotel)
"""

_GIFT_ORDERS_SQL = """
orders AS (
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY payment.status NULLS FIRST, payment.method NULLS FIRST,
                              "timestamp" NULLS FIRST, store_id NULLS FIRST, total NULLS FIRST,
                              line_items NULLS FIRST) AS copy_no
    FROM gift_order) WHERE copy_no = 1
),
judged AS (
  SELECT o.*, s.located_at,
         CASE WHEN o."timestamp" IS NULL THEN 'no_timestamp'
              WHEN s.id IS NULL THEN 'unknown_shop'
              WHEN h.id IS NULL THEN 'unplaced_shop' END AS reason
  FROM orders o
  LEFT JOIN gift_shop s ON s.id = o.store_id
  LEFT JOIN hotel h ON h.id = s.located_at
),
products AS (
  SELECT name, max(id) AS product_id FROM gift_product WHERE name IS NOT NULL GROUP BY name
),
lines AS (
  SELECT id, "timestamp", store_id, located_at, payment,
         unnest(line_items) AS item, generate_subscripts(line_items, 1) AS line_no
  FROM judged WHERE reason IS NULL
)
"""

FACT_GIFT_SHOP_SALES_SQL = "WITH " + _GIFT_ORDERS_SQL + """
SELECT l.id AS transaction_id, CAST(l.line_no AS INTEGER) AS line_no,
       CAST(year(l."timestamp") * 10000 + month(l."timestamp") * 100 + day(l."timestamp") AS INTEGER)
         AS date_key,
       l.located_at AS property_id, l.store_id AS shop_id, p.product_id,
       COALESCE(CAST(round(l.item.amount_per, 2) AS DECIMAL(10,2)), 0.00) AS sale_amount,
       CAST(COALESCE(l.item.quantity, 1) AS INTEGER) AS quantity,
       CAST(COALESCE(CAST(round(l.item.amount_per, 2) AS DECIMAL(10,2)), 0.00)
            * COALESCE(l.item.quantity, 1) AS DECIMAL(21,2)) AS line_total,
       COALESCE(l.payment.method, 'Unknown') AS payment_method,
       COALESCE(l.payment.status, 'Unknown') AS payment_status
FROM lines l JOIN products p ON p.name = l.item.description
"""

GIFT_REJECTS_SQL = "WITH " + _GIFT_ORDERS_SQL + """
SELECT id AS transaction_id, CAST(NULL AS INTEGER) AS line_no, reason FROM judged
WHERE reason IS NOT NULL
UNION ALL
SELECT l.id, CAST(l.line_no AS INTEGER), 'unknown_product' FROM lines l
WHERE l.item.description IS NULL
   OR l.item.description NOT IN (SELECT name FROM products)
"""
