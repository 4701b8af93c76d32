"""Fact maintenance from arriving source files.

Each stream reads new files of one source table with a declared schema,
resolves rows against the reference tables as they stand (a stream-static
join), and appends through the idempotent sink, so stopping and restarting
at any point yields the same final rows. The check-in stream keeps the ids
it has seen in the checkpointed state store, so a copy arriving in a later
batch is dropped; the gift-order stream keeps each id's preferred copy
there and re-emits an order when a better copy arrives. Progress and state live in the
checkpoint folder next to the warehouse; state grows with the number of
distinct ids, so sessions of this package keep it in RocksDB, off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innkeep.functions.dates import date_key
from innkeep.plans import facts
from innkeep.sources.schemas import FOLIO_LINE, GIFT_ORDER, STAY_EVENT
from innkeep.sources.store import TableStore
from innkeep.sources.tables import Sources
from innkeep.streaming.sinks import idempotent_sink

REVENUE_STREAM = "revenue_stream"
CHECKIN_STREAM = "checkin_stream"
GIFT_STREAM = "gift_sales_stream"


def _start(df: DataFrame, sink, checkpoint: str, name: str, available_now: bool,
           max_files: int | None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _reader(spark: SparkSession, schema, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader


def revenue_stream(spark: SparkSession, lines_path: str, sources: Sources, store: TableStore,
                   checkpoint: str, available_now: bool = True,
                   max_files: int | None = None) -> StreamingQuery:
    """Keep ``fact_revenue`` current from arriving bill-line files.

    Bills, hotels and guests are read as they stand; the resolvable bills
    are the static side of the join, so each micro-batch of lines shuffles
    only against them.
    """
    bills = (sources.folio
             .join(sources.hotel.select(F.col("id").alias("hotel_id")), "hotel_id", "left_semi")
             .join(sources.guest.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
             .select(F.col("id").alias("transaction_id"), "transaction_date",
                     F.col("hotel_id").alias("property_id"), "customer_id", "payment_method"))
    lines = _reader(spark, FOLIO_LINE, max_files).parquet(lines_path)
    rows = lines.select(F.col("id").alias("line_id"), "transaction_id", "description", "amount_per",
                        "quantity").join(bills, "transaction_id")
    out = rows.select(
        date_key("transaction_date").alias("date_key"), "property_id", "customer_id", "description",
        "transaction_id", "line_id", "amount_per", "quantity",
        (F.col("amount_per") * F.col("quantity")).alias("line_total"), "payment_method")
    sink = idempotent_sink(store, REVENUE_STREAM, lambda b, _: {"fact_revenue": b})
    return _start(out, sink, checkpoint, REVENUE_STREAM, available_now, max_files)


def checkin_stream(spark: SparkSession, events_path: str, sources: Sources, store: TableStore,
                   checkpoint: str, available_now: bool = True,
                   max_files: int | None = None) -> StreamingQuery:
    """Keep ``fact_checkin`` current from arriving front-desk event files.

    Only exact check-ins enter the de-duplication state, which remembers
    every event id seen, so repeated deliveries count once across batches.
    """
    events = (_reader(spark, STAY_EVENT, max_files).parquet(events_path)
              .where(F.col("event_code") == facts.CHECKIN_CODE)
              .dropDuplicates(["id"]))
    resolved = (events
                .join(sources.hotel.select(F.col("id").alias("property_id")), "property_id", "left_semi")
                .join(sources.guest.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"))
    out = resolved.select(F.col("id").alias("event_id"), date_key("event_date").alias("date_key"),
                          "property_id", "customer_id", "event_code")
    sink = idempotent_sink(store, CHECKIN_STREAM, lambda b, _: {"fact_checkin": b})
    return _start(out, sink, checkpoint, CHECKIN_STREAM, available_now, max_files)


ORDER_VERSIONS = "gift_order_versions"
VERSION = "_version"


def gift_sales_stream(spark: SparkSession, orders_path: str, sources: Sources, store: TableStore,
                      checkpoint: str, available_now: bool = True,
                      max_files: int | None = None) -> StreamingQuery:
    """Flatten arriving gift-order documents into sale lines, quarantining rejects.

    Copies of an order id may arrive in any batch and may differ. The state
    store keeps, per id, the preferred copy (the same rule as the batch
    fact); whenever an id's preferred copy changes, its lines and rejects are
    appended again under the batch id as version, together with the id's
    version marker. Readers keep each order's latest version only
    (``current_gift_rows``), so the result equals the batch fact however
    the copies arrive.
    """
    orders = _reader(spark, GIFT_ORDER, max_files).parquet(orders_path)
    best = orders.groupBy("id").agg(F.min(facts.preferred_copy(orders)).alias("_copy"))

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        s = sources
        docs = batch.select("id", F.col("_copy.store_id").alias("store_id"),
                            F.col("_copy.timestamp").alias("timestamp"), F.col("_copy.total").alias("total"),
                            F.col("_copy.payment").alias("payment"),
                            F.col("_copy.line_items").alias("line_items"))
        version = F.lit(batch_id).cast("long").alias(VERSION)
        return {
            ORDER_VERSIONS: docs.select(F.col("id").alias("transaction_id"), version),
            "fact_gift_shop_sales": facts.fact_gift_shop_sales(docs, s.gift_shop, s.gift_product, s.hotel)
            .withColumn(VERSION, version),
            "gift_rejects": facts.gift_rejects(docs, s.gift_shop, s.gift_product, s.hotel)
            .withColumn(VERSION, version),
        }

    sink = idempotent_sink(store, GIFT_STREAM, outputs)
    writer = (best.writeStream.queryName(GIFT_STREAM).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_gift_rows(store: TableStore, table: str) -> DataFrame | None:
    """Rows of ``table`` written by the gift stream, each order at its latest version."""
    rows = store.read(table)
    versions = store.read(ORDER_VERSIONS)
    if rows is None or versions is None:
        return None
    latest = versions.groupBy("transaction_id").agg(F.max(VERSION).alias(VERSION))
    return rows.join(latest, ["transaction_id", VERSION], "left_semi").drop(VERSION)
