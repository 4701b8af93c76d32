"""Keep a warehouse current from a folder to which files are added.

The warehouse remembers each source file that it has loaded, by path, size and time. A run reads
the fact rows of new files only, so its work follows what came since the last run, and rows dated
long ago load like any others. The list of files is committed together with the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.plans import warehouse as whmod
from innkeep.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from innkeep.sources.store import TableStore, path_exists
from innkeep.sources.tables import Sources

FILES_TABLE = "source_files"

# Per fact: the tables whose rows make it, those that its rows refer to, and what identifies a row.
FACT_INPUTS = {
    "fact_revenue": (("folio", "folio_line"), ("hotel", "guest"), ("line_id",)),
    "fact_checkin": (("stay_event",), ("hotel", "guest"), ("event_id",)),
    "fact_payroll": (("paycheck",), ("hotel", "staff"), ("payroll_id",)),
    "fact_gift_shop_sales": (("gift_order",), ("gift_shop", "gift_product", "hotel"),
                             ("transaction_id", "line_no")),
    whmod.GIFT_REJECTS: (("gift_order",), ("gift_shop", "gift_product", "hotel"),
                         ("transaction_id", "line_no")),
    "fact_property_amenity": (("hotel_amenity",), ("hotel",), ("property_id", "amenity_id")),
}


def source_files(spark: SparkSession, directory: str) -> DataFrame:
    """Files of all source tables in a folder, listed without reading them."""
    found = []
    for table in SOURCE_TABLES:
        path = f"{directory.rstrip('/')}/{table}.parquet"
        if path_exists(spark, path):
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            found.append(files.select(F.lit(table).alias("source"), "path", "length", "modificationTime"))
    if not found:
        raise FileNotFoundError(f"no source tables in {directory}")
    return reduce(DataFrame.union, found)


def candidates(fact: str, sources: Sources, new: dict[str, DataFrame]) -> DataFrame | None:
    """Fact rows that new files may have brought; None if they cannot have brought any.

    New bills are joined with all lines and new lines with all bills. If a table that the fact
    refers to has new files, rows that could not load before may load now, so all are looked at.
    """
    made_of, refers_to, identity = FACT_INPUTS[fact]
    if any(t in new for t in refers_to):
        return whmod.stored_fact(fact, sources)
    parts = []
    for table in (t for t in made_of if t in new):
        rows = new[table]
        if table == "gift_order":  # all copies of an order are weighed together
            rows = sources.gift_order.join(rows.select("id"), "id", "left_semi")
        parts.append(whmod.stored_fact(fact, sources.replace(**{table: rows})))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else reduce(DataFrame.unionByName, parts).dropDuplicates(list(identity))


def load_new_files(spark: SparkSession, directory: str, store: TableStore,
                   run_id: int | None = None, notes: str | None = None) -> DataFrame:
    """Append the rows of files not loaded yet; returns ``table_name`` and ``rows_added`` per fact.

    Rows that the warehouse holds already are left out, so a file that repeats rows, or that was
    replaced by a longer one, adds only what is new. Running again at once adds nothing. ``notes``
    are kept with the commit.
    """
    sources = Sources.parquet(spark, directory)
    files = source_files(spark, directory)
    if store.has(FILES_TABLE):
        files = files.join(store.read(FILES_TABLE), files.columns, "left_anti")
    paths: dict[str, list[str]] = {}
    for row in files.select("source", "path").collect():  # only what came since the last run
        paths.setdefault(row.source, []).append(row.path)
    new = {t: spark.read.schema(SOURCE_SCHEMAS[t]).parquet(*p) for t, p in paths.items()}
    if new:
        whmod.load_dimensions(sources, store, run_id)

    def load(fact: str) -> dict | None:
        rows = candidates(fact, sources, new)
        if rows is None:
            return None
        if store.has(fact):
            identity = FACT_INPUTS[fact][2]
            known = store.read(fact).select(*(F.col(c).alias(f"known_{c}") for c in identity))
            same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in identity]
            rows = rows.join(known, same, "left_anti")
        return whmod.write_table(store, fact, rows, "append", run_id)

    entries = [e for e in whmod.run_concurrently([lambda f=f: load(f) for f in FACT_INPUTS]) if e]
    if new:
        listed = spark.createDataFrame(files.collect(), files.schema)
        store.commit([*entries, {"table_name": FILES_TABLE, "action": "append", "status": "Success",
                                 "notes": notes, **store.write_batch(FILES_TABLE, listed)}])
    added = {e["table_name"]: int(e["rows"]) for e in entries}
    return spark.createDataFrame([(f, added.get(f, 0)) for f in FACT_INPUTS],
                                 "table_name string, rows_added bigint")
