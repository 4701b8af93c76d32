"""Profiling of source tables and the personal-data audit.

Both run one aggregate per table (a single scan each) and stack the
results; column names come from the schemas, so no data reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.dates import midnight
from innkeep.sources.schemas import EVENT_COLUMNS, SOURCE_TABLES

# Substrings of a column name that suggest personal data.
PII_KEYWORDS = ("customer", "first_name", "last_name", "email", "phone", "address", "ssn", "social",
                "card_number", "card_stub")

PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("min_date", T.TimestampNTZType()),
    T.StructField("max_date", T.TimestampNTZType()),
    T.StructField("known", T.BooleanType()),
])

PII_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("populated", T.LongType()),
])


def profile_tables(tables: Mapping[str, DataFrame], known: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Rows, top-level columns and event-date range per table; flags unknown tables."""
    parts = []
    for name, df in tables.items():
        event = EVENT_COLUMNS.get(name)
        if event and event in df.columns:
            ts = midnight(event) if isinstance(df.schema[event].dataType, T.DateType) else F.col(event)
            lo, hi = F.min(ts.cast("timestamp_ntz")), F.max(ts.cast("timestamp_ntz"))
        else:
            lo = hi = F.lit(None).cast("timestamp_ntz")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), lo.alias("min_date"), hi.alias("max_date"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(df.columns)).cast("int").alias("column_count"),
                             "min_date", "max_date", F.lit(name in known).alias("known")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flagged_columns(schema: T.StructType, keywords: tuple[str, ...] = PII_KEYWORDS) -> list[tuple[str, str]]:
    """(column, keyword) for every top-level column whose lower-cased name holds a keyword."""
    return [(f.name, k) for f in schema.fields for k in keywords if k in f.name.lower()]


def pii_audit(spark: SparkSession, tables: Mapping[str, DataFrame],
              keywords: tuple[str, ...] = PII_KEYWORDS) -> DataFrame:
    """One row per (table, column, keyword) hit with the column's non-null count."""
    parts = []
    for name, df in tables.items():
        hits = flagged_columns(df.schema, keywords)
        if not hits:
            continue
        columns = sorted({c for c, _ in hits})
        counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(columns)])
        index = {c: i for i, c in enumerate(columns)}
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("keyword"),
                                  F.col(f"c{index[c]}").cast("long").alias("populated"))
                         for c, k in hits])
        parts.append(counts.select(F.explode(rows).alias("r"))
                     .select(F.lit(name).alias("table_name"), "r.column_name", "r.keyword", "r.populated"))
    if not parts:
        return spark.createDataFrame([], PII_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL: the profile of the twelve source tables; the event-date
# column of each dated table is stated here.
PROFILE_TABLES_SQL = """
SELECT 'hotel' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, 9 AS column_count,
       CAST(NULL AS TIMESTAMP) AS min_date, CAST(NULL AS TIMESTAMP) AS max_date, TRUE AS known FROM hotel
UNION ALL SELECT 'guest', COUNT(*), 9, NULL, NULL, TRUE FROM guest
UNION ALL SELECT 'stay_event', COUNT(*), 5, CAST(min(event_date) AS TIMESTAMP), CAST(max(event_date) AS TIMESTAMP),
                 TRUE FROM stay_event
UNION ALL SELECT 'folio', COUNT(*), 7, min(transaction_date), max(transaction_date), TRUE FROM folio
UNION ALL SELECT 'folio_line', COUNT(*), 5, NULL, NULL, TRUE FROM folio_line
UNION ALL SELECT 'staff', COUNT(*), 14, NULL, NULL, TRUE FROM staff
UNION ALL SELECT 'paycheck', COUNT(*), 14, CAST(min(pay_date) AS TIMESTAMP), CAST(max(pay_date) AS TIMESTAMP),
                 TRUE FROM paycheck
UNION ALL SELECT 'hotel_amenity', COUNT(*), 7, NULL, NULL, TRUE FROM hotel_amenity
UNION ALL SELECT 'gift_shop', COUNT(*), 7, NULL, NULL, TRUE FROM gift_shop
UNION ALL SELECT 'gift_product', COUNT(*), 4, NULL, NULL, TRUE FROM gift_product
UNION ALL SELECT 'gift_order', COUNT(*), 6, min("timestamp"), max("timestamp"), TRUE FROM gift_order
UNION ALL SELECT 'shopper', COUNT(*), 6, NULL, NULL, TRUE FROM shopper
"""

# Reference SQL: every (table, column, keyword) hit over the source tables,
# stated out, with the column's non-null count.
PII_AUDIT_HITS = (
    ("hotel", "street_address", "address"),
    ("hotel", "email", "email"),
    ("hotel", "phone", "phone"),
    ("guest", "first_name", "first_name"),
    ("guest", "last_name", "last_name"),
    ("guest", "email", "email"),
    ("guest", "phone", "phone"),
    ("guest", "address", "address"),
    ("stay_event", "customer_id", "customer"),
    ("folio", "customer_id", "customer"),
    ("folio", "payment_card_stub", "card_stub"),
    ("staff", "first_name", "first_name"),
    ("staff", "last_name", "last_name"),
    ("staff", "address", "address"),
    ("staff", "email", "email"),
    ("staff", "phone", "phone"),
    ("staff", "ssn", "ssn"),
    ("paycheck", "social_security", "social"),
    ("shopper", "first_name", "first_name"),
    ("shopper", "last_name", "last_name"),
    ("shopper", "email", "email"),
)

PII_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS keyword, "
    f"CAST(COUNT({c}) AS BIGINT) AS populated FROM {t}"
    for t, c, k in PII_AUDIT_HITS)
