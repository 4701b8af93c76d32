"""The document mirror of the relational hotel tables, and reports over it.

Each relational table becomes a collection of JSON documents, one per row:
decimals become floating-point numbers, dates become midnight timestamps,
binary columns are dropped and null fields are left out of the document.
Collections live in an append-only store; a clean mirror replaces a
collection with one commit, otherwise documents are appended.

The mirror reports are the document-side versions of the discovery
reports: they aggregate per id before looking names up, and round to cents
half to even, as a document database's ``$round`` does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.money import round_half_even
from innkeep.plans.facts import CHECKIN_CODE
from innkeep.plans.source_reports import CARD_METHODS
from innkeep.sources.schemas import RELATIONAL_TABLES, SOURCE_SCHEMAS
from innkeep.sources.store import TableStore


def document_type(dtype: T.DataType) -> T.DataType | None:
    """The document-friendly type of a column; None drops the column."""
    if isinstance(dtype, T.BinaryType):
        return None
    if isinstance(dtype, T.DecimalType):
        return T.DoubleType()
    if isinstance(dtype, T.DateType):
        return T.TimestampNTZType()
    return dtype


def document_schema(schema: T.StructType) -> T.StructType:
    fields = []
    for f in schema.fields:
        t = document_type(f.dataType)
        if t is not None:
            fields.append(T.StructField(f.name, t, True))
    return T.StructType(fields)


def as_documents(df: DataFrame) -> DataFrame:
    """Cast every column to its document type, dropping binary columns."""
    cols = []
    for f in df.schema.fields:
        t = document_type(f.dataType)
        if t is not None:
            cols.append(F.col(f"`{f.name}`").cast(t).alias(f.name))
    return df.select(*cols)


def mirror_store(spark: SparkSession, root: str) -> TableStore:
    """The document collections under ``root``, stored as JSON lines."""
    return TableStore(spark, root, file_format="json")


def mirror_to_documents(spark: SparkSession, tables: Mapping[str, DataFrame], store: TableStore,
                        clean: bool = True) -> DataFrame:
    """Write each table as a collection; report documents written per table."""
    entries = []
    for name, df in tables.items():
        batch = store.write_batch(name, as_documents(df))
        entries.append({"table_name": name, "action": "replace" if clean else "append",
                        "status": "Success", **batch})
    store.commit(entries)
    return spark.createDataFrame([(e["table_name"], e["rows"]) for e in entries],
                                 "table_name string, documents_written bigint")


def read_collection(store: TableStore, name: str) -> DataFrame:
    """A mirrored collection read with its declared document schema."""
    df = store.read(name, document_schema(SOURCE_SCHEMAS[name]))
    if df is None:
        raise LookupError(f"collection {name!r} has not been mirrored")
    return df


def reconcile_counts(sources: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Source rows against mirrored documents per table, with a match flag."""
    parts = []
    for name, df in sources.items():
        src = df.agg(F.count(F.lit(1)).alias("source_count"))
        mirrored = store.read(name, document_schema(SOURCE_SCHEMAS[name])) if store.has(name) else None
        mir = (mirrored.agg(F.count(F.lit(1)).alias("mirror_count")) if mirrored is not None
               else df.sparkSession.createDataFrame([(0,)], "mirror_count bigint"))
        parts.append(src.select(F.lit(name).alias("table_name"), "source_count",
                                mir.select("mirror_count").scalar().alias("mirror_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("match", F.col("source_count") == F.col("mirror_count"))


def doc_monthly_card_revenue(store: TableStore, methods=CARD_METHODS) -> DataFrame:
    """Card revenue per hotel id and month on the mirror, then labelled with the name."""
    folio = read_collection(store, "folio")
    hotel = read_collection(store, "hotel")
    per_hotel = (folio.where(F.col("payment_method").isin(list(methods)))
                 .groupBy(F.col("hotel_id").alias("property_id"),
                          F.year("transaction_date").alias("yr"), F.month("transaction_date").alias("mo"))
                 .agg(round_half_even(F.sum("amount"), 2).alias("total_revenue")))
    names = hotel.select(F.col("id").alias("property_id"), F.col("name").alias("property_name"))
    return (per_hotel.join(names, "property_id")
            .select("property_id", "property_name", "yr", "mo", "total_revenue")
            .orderBy("yr", "mo", F.col("total_revenue").desc(), "property_id"))


DOC_MONTHLY_CARD_REVENUE_SQL = """
SELECT f.hotel_id AS property_id, h.name AS property_name,
       CAST(year(f.transaction_date) AS INTEGER) AS yr, CAST(month(f.transaction_date) AS INTEGER) AS mo,
       round_even(SUM(CAST(f.amount AS DOUBLE)), 2) AS total_revenue
FROM folio f JOIN hotel h ON h.id = f.hotel_id
WHERE f.payment_method IN ('American', 'Discover')
GROUP BY 1, 2, 3, 4
"""


def doc_revenue_by_product(store: TableStore) -> DataFrame:
    """Line revenue per exact description on the mirror, rounded to cents half to even."""
    lines = read_collection(store, "folio_line")
    return (lines.groupBy("description")
            .agg(round_half_even(F.sum(F.col("amount_per") * F.col("quantity")), 2).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), "description"))


DOC_REVENUE_BY_PRODUCT_SQL = """
SELECT description, round_even(SUM(CAST(amount_per AS DOUBLE) * quantity), 2) AS total_revenue
FROM folio_line GROUP BY description
"""


def doc_monthly_checkins(store: TableStore) -> DataFrame:
    """Distinct check-ins per property id and month; unknown properties stay, unnamed."""
    events = read_collection(store, "stay_event")
    hotel = read_collection(store, "hotel")
    checkins = (events.where(F.col("event_code") == CHECKIN_CODE)
                .select("id", "property_id", "event_date").distinct())
    per_id = (checkins.groupBy("property_id", F.year("event_date").alias("yr"),
                               F.month("event_date").alias("mo"))
              .agg(F.count(F.lit(1)).alias("checkin_count")))
    names = hotel.select(F.col("id").alias("property_id"), F.col("name").alias("property_name"))
    return (per_id.join(names, "property_id", "left")
            .select("property_id", "property_name", "yr", "mo", "checkin_count")
            .orderBy("yr", "mo", F.col("checkin_count").desc(), "property_id"))


DOC_MONTHLY_CHECKINS_SQL = """
SELECT e.property_id, h.name AS property_name, CAST(year(e.event_date) AS INTEGER) AS yr,
       CAST(month(e.event_date) AS INTEGER) AS mo, CAST(COUNT(*) AS BIGINT) AS checkin_count
FROM (SELECT DISTINCT id, property_id, event_date FROM stay_event WHERE event_code = 'checkin') e
LEFT JOIN hotel h ON h.id = e.property_id
GROUP BY 1, 2, 3, 4
"""

MIRROR_TABLES = RELATIONAL_TABLES

MIRROR_TO_DOCUMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS documents_written FROM {t}"
    for t in RELATIONAL_TABLES)

RECONCILE_MIRROR_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS source_count, "
    f"CAST(COUNT(*) AS BIGINT) AS mirror_count, TRUE AS match FROM {t}"
    for t in RELATIONAL_TABLES)
