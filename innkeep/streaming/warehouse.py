"""Feed all facts of a warehouse from one stream of arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innkeep.plans import warehouse as whmod
from innkeep.plans.arrivals import ARRIVING, arrived_ids, of_arrived
from innkeep.sources.schemas import ARRIVAL
from innkeep.sources.store import TableStore
from innkeep.sources.tables import Sources
from innkeep.streaming.sinks import batch_tag, committed_tags

WAREHOUSE_STREAM = "warehouse_stream"
# The source ids that have arrived so far, each once.
ARRIVED = "arrived_ids"


def warehouse_stream(sources: Sources, arrivals_path: str, store: TableStore, checkpoint: str,
                     available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append the fact rows of every source id as it arrives to the warehouse's own facts.

    The other tables are read as they stand. An id that arrives again adds nothing: the ids that
    came are a table of the store, and a join with it leaves only new ones. They are not kept in
    the stream's state, which by default is held in memory and fills it when a large backlog
    arrives. The new ids of a micro-batch are committed together with the fact rows made from
    them under the batch's number, so that a batch repeated after a restart is known and skipped.
    """
    spark = sources.spark
    reader = spark.readStream.schema(ARRIVAL)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    ids = arrived_ids(reader.parquet(arrivals_path)).select("fact_table", "source_id")

    def load(batch: DataFrame, number: int) -> None:
        tag = batch_tag(WAREHOUSE_STREAM, number)
        if tag in committed_tags(store):
            return
        new, known = batch.distinct(), store.read(ARRIVED)
        if known is not None:
            new = new.join(known, new.columns, "left_anti")
        listed = store.write_batch(ARRIVED, new)
        came = of_arrived(sources, spark.read.schema(new.schema).parquet(listed["batch_path"]))
        entries = whmod.run_concurrently([
            lambda f=f: whmod.write_table(store, f, whmod.stored_fact(f, came), "append", None)
            for f in (*ARRIVING, whmod.GIFT_REJECTS)])
        entries.append({"table_name": ARRIVED, "action": "append", "status": "Success", **listed})
        store.commit([{**e, "notes": tag} for e in entries])

    writer = (ids.writeStream.queryName(WAREHOUSE_STREAM).option("checkpointLocation", checkpoint)
              .foreachBatch(load))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
