"""The eight dimensions of the star schema.

Every dimension is insert-only: an incremental build adds only natural keys
not yet present, and new surrogate keys continue after the current maximum.
Each builder takes the source rows and, optionally, the existing dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.dates import CALENDAR_END, CALENDAR_START, date_key, is_weekend
from innkeep.functions.money import to_cents
from innkeep.operators.keys import dense_keys

DIM_DATE_COLUMNS = ["date_key", "full_date", "day_of_week", "day_of_month", "month_num",
                    "month_name", "quarter", "year", "is_weekend"]
DIM_PROPERTY_COLUMNS = ["property_key", "property_id", "name", "street_address", "city", "state", "zip"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "first_name", "last_name", "email", "city",
                        "state", "zip"]
DIM_PRODUCT_COLUMNS = ["product_key", "description", "category"]
DIM_EMPLOYEE_COLUMNS = ["employee_key", "employee_id", "first_name", "last_name", "email",
                        "job_title", "employment_type", "base_salary", "property_id"]
DIM_AMENITY_COLUMNS = ["amenity_key", "amenity_id", "amenity_name", "amenity_key_code", "group_key",
                       "group_display_name"]
DIM_SHOP_COLUMNS = ["shop_key", "shop_id", "name", "city", "state", "zip", "located_at", "date_opened"]
DIM_GIFT_PRODUCT_COLUMNS = ["gift_product_key", "product_id", "name", "price", "category"]


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def dim_date(spark: SparkSession, start: dt.date | str = CALENDAR_START,
             end: dt.date | str = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    first, last = _as_date(start), _as_date(end)
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (
        spark.range(0, max(days, 0))
        .select(d.alias("full_date"))
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            F.date_format("full_date", "EEEE").alias("day_of_week"),
            F.dayofmonth("full_date").alias("day_of_month"),
            F.month("full_date").alias("month_num"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.quarter("full_date").alias("quarter"),
            F.year("full_date").alias("year"),
            is_weekend("full_date").alias("is_weekend"),
        )
    )


def _key_offset(existing: DataFrame | None, key_col: str, known: int | None = None) -> int:
    """The largest surrogate key so far: given by the caller when known, else scanned."""
    if known is not None:
        return known
    if existing is None:
        return 0
    value = existing.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def _new_only(rows: DataFrame, natural: str, existing: DataFrame | None, existing_natural: str,
              since_id: int | None) -> DataFrame:
    if since_id is not None:
        rows = rows.where(F.col(natural) > F.lit(since_id))
    if existing is not None:
        rows = rows.join(existing.select(F.col(existing_natural).alias(natural)), natural, "left_anti")
    return rows


def dim_property(hotel: DataFrame, existing: DataFrame | None = None,
                 since_id: int | None = None, key_offset: int | None = None) -> DataFrame:
    """Hotels keyed by id order; contact columns dropped, values copied unchanged."""
    rows = hotel.select(F.col("id").alias("property_id"), "name", "street_address", "city", "state", "zip")
    rows = _new_only(rows, "property_id", existing, "property_id", since_id)
    offset = _key_offset(existing, "property_key", key_offset)
    keyed = dense_keys(rows, "property_id", "property_key", offset)
    return keyed.select(*DIM_PROPERTY_COLUMNS)


def customer_rows(guest: DataFrame) -> DataFrame:
    """Guests as the dimension holds them, not numbered."""
    return guest.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email", "city",
                        "state", "zip")


def dim_customer(guest: DataFrame, existing: DataFrame | None = None,
                 since_id: int | None = None, key_offset: int | None = None) -> DataFrame:
    """Guests keyed by id order, without phone or street address."""
    rows = customer_rows(guest)
    rows = _new_only(rows, "customer_id", existing, "customer_id", since_id)
    offset = _key_offset(existing, "customer_key", key_offset)
    keyed = dense_keys(rows, "customer_id", "customer_key", offset)
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def product_rows(folio_line: DataFrame) -> DataFrame:
    """Distinct bill-line descriptions, not numbered."""
    return folio_line.select("description").where(F.col("description").isNotNull()).distinct()


def dim_product(folio_line: DataFrame, existing: DataFrame | None = None,
                key_offset: int | None = None) -> DataFrame:
    """Distinct bill-line descriptions, compared exactly, keyed in code-point order."""
    rows = product_rows(folio_line)
    rows = _new_only(rows, "description", existing, "description", None)
    offset = _key_offset(existing, "product_key", key_offset)
    keyed = dense_keys(rows, "description", "product_key", offset)
    return keyed.select("product_key", "description", F.lit(None).cast("string").alias("category"))


def dim_employee(staff: DataFrame, existing: DataFrame | None = None,
                 since_id: int | None = None, key_offset: int | None = None) -> DataFrame:
    """Staff keyed by id order, without SSN, phone or address; salary stays in cents."""
    rows = staff.select(F.col("id").alias("employee_id"), "first_name", "last_name", "email",
                        "job_title", "employment_type", "base_salary", "property_id")
    rows = _new_only(rows, "employee_id", existing, "employee_id", since_id)
    offset = _key_offset(existing, "employee_key", key_offset)
    keyed = dense_keys(rows, "employee_id", "employee_key", offset)
    return keyed.select(*DIM_EMPLOYEE_COLUMNS)


def dim_amenity(hotel_amenity: DataFrame, existing: DataFrame | None = None,
                key_offset: int | None = None) -> DataFrame:
    """One row per amenity offered anywhere; its attributes repeat on every offer row."""
    rows = hotel_amenity.groupBy("amenity_id").agg(
        F.min("display_name").alias("amenity_name"),
        F.min("key").alias("amenity_key_code"),
        F.min("group_key").alias("group_key"),
        F.min("group_display_name").alias("group_display_name"),
    )
    rows = _new_only(rows, "amenity_id", existing, "amenity_id", None)
    offset = _key_offset(existing, "amenity_key", key_offset)
    keyed = dense_keys(rows, "amenity_id", "amenity_key", offset)
    return keyed.select(*DIM_AMENITY_COLUMNS)


def dim_shop(gift_shop: DataFrame, existing: DataFrame | None = None,
             key_offset: int | None = None) -> DataFrame:
    """Shop documents with defaults: name ``Unknown``; city, state and zip empty."""
    rows = gift_shop.select(
        F.col("id").alias("shop_id"),
        F.coalesce("name", F.lit("Unknown")).alias("name"),
        F.coalesce("city", F.lit("")).alias("city"),
        F.coalesce("state", F.lit("")).alias("state"),
        F.coalesce("zip", F.lit("")).alias("zip"),
        "located_at",
        "date_opened",
    )
    rows = _new_only(rows, "shop_id", existing, "shop_id", None)
    offset = _key_offset(existing, "shop_key", key_offset)
    keyed = dense_keys(rows, "shop_id", "shop_key", offset)
    return keyed.select(*DIM_SHOP_COLUMNS)


def gift_product_rows(gift_product: DataFrame) -> DataFrame:
    """Product documents with defaults: ``Unknown`` name, price 0, ``Uncategorized``."""
    return gift_product.select(
        F.col("id").alias("product_id"),
        F.coalesce("name", F.lit("Unknown")).alias("name"),
        to_cents("price", default=0).alias("price"),
        F.coalesce("category", F.lit("Uncategorized")).alias("category"),
    )


def dim_gift_product(gift_product: DataFrame, existing: DataFrame | None = None,
                     key_offset: int | None = None) -> DataFrame:
    """Gift products keyed by id order; two products sharing a name stay two rows."""
    rows = _new_only(gift_product_rows(gift_product), "product_id", existing, "product_id", None)
    offset = _key_offset(existing, "gift_product_key", key_offset)
    keyed = dense_keys(rows, "product_id", "gift_product_key", offset)
    return keyed.select(*DIM_GIFT_PRODUCT_COLUMNS)


# ----------------------------------------------------------- reference SQL
# Each dimension of a full build in DuckDB SQL over the source tables.

DIM_PROPERTY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS property_key, id AS property_id, name,
       street_address, city, state, zip
FROM hotel
"""

DIM_CUSTOMER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS customer_key, id AS customer_id, first_name,
       last_name, email, city, state, zip
FROM guest
"""

DIM_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY description) AS BIGINT) AS product_key, description,
       CAST(NULL AS VARCHAR) AS category
FROM (SELECT DISTINCT description FROM folio_line WHERE description IS NOT NULL)
"""

DIM_EMPLOYEE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS employee_key, id AS employee_id, first_name,
       last_name, email, job_title, employment_type, base_salary, property_id
FROM staff
"""

DIM_AMENITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amenity_id) AS BIGINT) AS amenity_key, amenity_id,
       amenity_name, amenity_key_code, group_key, group_display_name
FROM (SELECT amenity_id, min(display_name) AS amenity_name, min(key) AS amenity_key_code,
             min(group_key) AS group_key, min(group_display_name) AS group_display_name
      FROM hotel_amenity GROUP BY amenity_id)
"""

DIM_SHOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS shop_key, id AS shop_id,
       COALESCE(name, 'Unknown') AS name, COALESCE(city, '') AS city, COALESCE(state, '') AS state,
       COALESCE(zip, '') AS zip, located_at, date_opened
FROM gift_shop
"""

DIM_GIFT_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS gift_product_key, id AS product_id,
       COALESCE(name, 'Unknown') AS name,
       COALESCE(CAST(round(price, 2) AS DECIMAL(10,2)), 0.00) AS price,
       COALESCE(category, 'Uncategorized') AS category
FROM gift_product
"""
