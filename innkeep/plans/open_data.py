"""The de-identified open gift-shop dataset.

Properties that host a shop, every gift product, and gift sale lines with
natural ids and dates only. Transaction ids are assigned afresh in the order
of all output columns, never from the source order ids. Publishing audits
the column names first and refuses to write anything on a hit; a published
snapshot replaces the earlier one with a single commit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.dates import key_to_date
from innkeep.operators.keys import dense_row_numbers
from innkeep.plans.profiling import PII_KEYWORDS, flagged_columns
from innkeep.plans.facts import FACT_GIFT_SHOP_SALES_SQL
from innkeep.sources.store import TableStore

OPEN_TRANSACTION_ORDER = ["transaction_date", "property_id", "product_id", "quantity", "sale_amount",
                          "payment_method", "payment_status"]


log = logging.getLogger(__name__)


class PublishRefused(RuntimeError):
    """Raised when an export column looks like personal data."""


def open_properties(wh) -> DataFrame:
    """Hotels whose id is the location of at least one shop, without contact details."""
    locations = wh.shop_locations().select(F.col("located_at").alias("property_id")).where(
        F.col("property_id").isNotNull())
    return (wh.properties().join(locations, "property_id", "left_semi")
            .select("property_id", "name", "city", "state", "zip"))


def open_products(wh) -> DataFrame:
    """Every gift product as the dimension holds it."""
    return wh.gift_products().select("product_id", "name", "price", "category")


def _open_lines(wh) -> DataFrame:
    props = open_properties(wh).select("property_id", F.lit(True).alias("_p"))
    prods = open_products(wh).select("product_id", F.lit(True).alias("_q"))
    return (wh.fact_gift_shop_sales
            .select(key_to_date("date_key").alias("transaction_date"), "property_id", "product_id",
                    "quantity", "sale_amount", "payment_method", "payment_status")
            .join(props, "property_id", "left").join(prods, "product_id", "left"))


def open_transactions(wh) -> DataFrame:
    """Gift lines at open properties with open products, numbered 1..n afresh."""
    kept = _open_lines(wh).where(F.col("_p") & F.col("_q")).drop("_p", "_q")
    numbered = dense_row_numbers(kept, OPEN_TRANSACTION_ORDER, "transaction_id")
    return numbered.select("transaction_id", *OPEN_TRANSACTION_ORDER)


def open_transaction_drops(wh) -> DataFrame:
    """Gift lines left out of the open dataset, by missing property and missing product."""
    lines = _open_lines(wh)
    return lines.agg(
        F.count(F.when(F.col("_p").isNull(), 1)).alias("dropped_no_property"),
        F.count(F.when(F.col("_p").isNotNull() & F.col("_q").isNull(), 1)).alias("dropped_no_product"))


def count_drops(wh) -> str:
    """Count the gift lines left out of the open dataset, log the counts and return them as a note."""
    counts = open_transaction_drops(wh).first().asDict()
    note = ", ".join(f"{name}={n}" for name, n in counts.items())
    log.info("open transactions: %s", note)
    return note


def audit_columns(frames: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """(table, column, keyword) hits over the export schemas; no data is read."""
    return [(name, col, kw) for name, df in frames.items() for col, kw in flagged_columns(df.schema, PII_KEYWORDS)]


def publish_open_dataset(wh, store: TableStore) -> DataFrame:
    """Audit, then replace the published snapshot of properties, products and transactions."""
    frames = {"properties": open_properties(wh), "products": open_products(wh)}
    lines = _open_lines(wh).drop("_p", "_q").withColumn("transaction_id", F.lit(0).cast("long"))
    hits = audit_columns({**frames, "transactions": lines})
    if hits:
        raise PublishRefused(f"columns look like personal data: {hits}")
    frames["transactions"] = open_transactions(wh)
    entries = []
    for name, df in frames.items():
        batch = store.write_batch(name, df)
        entries.append({"table_name": name, "action": "replace", "status": "Success", **batch,
                        "notes": count_drops(wh) if name == "transactions" else None})
    store.commit(entries)
    return store.spark.createDataFrame([(e["table_name"], e["rows"]) for e in entries],
                                       "table_name string, row_count bigint")


# ----------------------------------------------------------- reference SQL

OPEN_PROPERTIES_SQL = """
SELECT id AS property_id, name, city, state, zip FROM hotel
WHERE id IN (SELECT located_at FROM gift_shop WHERE located_at IS NOT NULL)
"""

OPEN_PRODUCTS_SQL = """
SELECT id AS product_id, COALESCE(name, 'Unknown') AS name,
       COALESCE(CAST(round(price, 2) AS DECIMAL(10,2)), 0.00) AS price,
       COALESCE(category, 'Uncategorized') AS category
FROM gift_product
"""

OPEN_TRANSACTIONS_SQL = "WITH g AS (" + FACT_GIFT_SHOP_SALES_SQL + """),
t AS (
  SELECT make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) AS transaction_date,
         property_id, product_id, quantity, sale_amount, payment_method, payment_status
  FROM g
  WHERE property_id IN (SELECT located_at FROM gift_shop WHERE located_at IS NOT NULL)
    AND property_id IN (SELECT id FROM hotel)
    AND product_id IN (SELECT id FROM gift_product)
)
SELECT CAST(row_number() OVER (ORDER BY transaction_date, property_id, product_id, quantity, sale_amount,
                                        payment_method, payment_status) AS BIGINT) AS transaction_id, *
FROM t
"""
