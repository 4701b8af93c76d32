"""The star-schema warehouse: its tables, full refresh and incremental loads.

Two views of one warehouse share an interface:

* ``DerivedWarehouse`` defines every table lazily from the source tables, so
  a report over it is one Catalyst plan from the scans to the result;
* ``StoredWarehouse`` reads the committed tables of a ``TableStore``.

Reports accept either. Loads write through a ``TableStore``: full refresh
replaces all thirteen tables, incremental loads append rows past the stored
marks, and every batch commits together with its mark.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.dates import CALENDAR_END, CALENDAR_START, date_key, key_to_date
from innkeep.operators.partitions import spread, tasks_for
from innkeep.plans import dimensions as dims
from innkeep.plans import facts
from innkeep.sources.store import TableStore
from innkeep.sources.tables import Sources

DIMENSION_TABLES = ("dim_date", "dim_property", "dim_customer", "dim_product", "dim_employee",
                    "dim_amenity", "dim_shop", "dim_gift_product")
FACT_TABLES = ("fact_revenue", "fact_checkin", "fact_gift_shop_sales", "fact_payroll",
               "fact_property_amenity")
WAREHOUSE_TABLES = DIMENSION_TABLES + FACT_TABLES
GIFT_REJECTS = "gift_rejects"

# Dated facts, the column their month partitions derive from, and the sort
# keys inside each file, so date and property filters skip most files.
MONTH_PARTITIONED = ("fact_revenue", "fact_checkin", "fact_gift_shop_sales", "fact_payroll")
MONTH_COLUMN = "date_month"
# The month comes first: a partitioned write keeps an order that starts with its partition.
FACT_SORT = ["date_month", "date_key", "property_id"]

# (source table, warehouse table) pairs tracked by the load state.
LOAD_PAIRS = (
    ("hotel", "dim_property"),
    ("guest", "dim_customer"),
    ("folio_line", "dim_product"),
    ("staff", "dim_employee"),
    ("hotel_amenity", "dim_amenity"),
    ("gift_shop", "dim_shop"),
    ("gift_product", "dim_gift_product"),
    ("folio", "fact_revenue"),
    ("stay_event", "fact_checkin"),
    ("gift_order", "fact_gift_shop_sales"),
    ("paycheck", "fact_payroll"),
    ("hotel_amenity", "fact_property_amenity"),
)
SOURCE_OF = {target: source for source, target in LOAD_PAIRS}

# Natural id column of each dimension, whose maximum is the dimension's mark.
DIMENSION_IDS = {
    "dim_property": "property_id",
    "dim_customer": "customer_id",
    "dim_employee": "employee_id",
    "dim_amenity": "amenity_id",
    "dim_shop": "shop_id",
    "dim_gift_product": "product_id",
}

# Source timestamp kept on stored rows so the load mark is the true maximum
# loaded, never a value cut to midnight.
MARK_COLUMNS = {
    "fact_revenue": "transaction_ts",
    "fact_gift_shop_sales": "order_ts",
}


class DerivedWarehouse:
    """Every warehouse table defined from the sources, built on first use."""

    def __init__(self, sources: Sources, calendar_start: dt.date | str = CALENDAR_START,
                 calendar_end: dt.date | str = CALENDAR_END):
        self.sources = sources
        self.spark = sources.spark
        self.calendar = (calendar_start, calendar_end)
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def _build(self, name: str) -> DataFrame:
        s = self.sources
        builders = {
            "dim_date": lambda: dims.dim_date(self.spark, *self.calendar),
            "dim_property": lambda: dims.dim_property(s.hotel),
            "dim_customer": lambda: dims.dim_customer(s.guest),
            "dim_product": lambda: dims.dim_product(s.folio_line),
            "dim_employee": lambda: dims.dim_employee(s.staff),
            "dim_amenity": lambda: dims.dim_amenity(s.hotel_amenity),
            "dim_shop": lambda: dims.dim_shop(s.gift_shop),
            "dim_gift_product": lambda: dims.dim_gift_product(s.gift_product),
            "fact_revenue": lambda: facts.fact_revenue(s.folio, s.folio_line, s.hotel, s.guest),
            "fact_checkin": lambda: facts.fact_checkin(s.stay_event, s.hotel, s.guest),
            "fact_gift_shop_sales": lambda: facts.fact_gift_shop_sales(
                s.gift_order, s.gift_shop, s.gift_product, s.hotel),
            "fact_payroll": lambda: facts.fact_payroll(s.paycheck, s.staff, s.hotel),
            "fact_property_amenity": lambda: facts.fact_property_amenity(s.hotel_amenity, s.hotel),
            GIFT_REJECTS: lambda: facts.gift_rejects(s.gift_order, s.gift_shop, s.gift_product, s.hotel),
        }
        return builders[name]()

    def properties(self) -> DataFrame:
        """Property id with the attributes reports label rows with."""
        return self.sources.hotel.select(F.col("id").alias("property_id"), "name", "city", "state", "zip")

    def gift_products(self) -> DataFrame:
        """Gift products as the dimension holds them, not numbered."""
        return dims.gift_product_rows(self.sources.gift_product)

    def shop_locations(self) -> DataFrame:
        """The hotel that each shop names as its place."""
        return self.sources.gift_shop.select("located_at")

    def revenue_dates(self) -> DataFrame:
        """Date keys of all bills with revenue lines; bills are not multiplied by their lines."""
        s = self.sources
        bills = facts.revenue_bills(s.folio, s.hotel, s.guest)
        return spread(bills, "transaction_id", tasks=tasks_for(s.folio_line)).join(
            s.folio_line.select("transaction_id"), "transaction_id", "left_semi").select(
            date_key("transaction_date").alias("date_key"))

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES or name == GIFT_REJECTS:
            return self.table(name)
        raise AttributeError(name)


class StoredWarehouse:
    """The committed tables of a store, read as they stand."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def table(self, name: str) -> DataFrame:
        df = self.store.read(name)
        if df is None:
            raise LookupError(f"warehouse table {name!r} has not been loaded")
        return df

    def properties(self) -> DataFrame:
        return self.table("dim_property").select("property_id", "name", "city", "state", "zip")

    def gift_products(self) -> DataFrame:
        return self.table("dim_gift_product").select("product_id", "name", "price", "category")

    def shop_locations(self) -> DataFrame:
        return self.table("dim_shop").select("located_at")

    def revenue_dates(self) -> DataFrame:
        return self.table("fact_revenue").select("date_key")

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES or name == GIFT_REJECTS:
            return self.table(name)
        raise AttributeError(name)


def month_partitioned(df: DataFrame) -> DataFrame:
    """Add the ``yyyyMM`` partition column derived from ``date_key``."""
    return df.withColumn(MONTH_COLUMN, F.floor(F.col("date_key") / 100).cast("int"))


def clustered(df: DataFrame, name: str) -> DataFrame:
    """Bring the rows of a month together before a partitioned write.

    Spark sizes the writer tasks from the measured data: a large month is split over several,
    small months share one.
    """
    if name != "fact_revenue":
        return df.hint("rebalance", F.col(MONTH_COLUMN))
    # What a bill repeats in each of its lines stands together and first, where compression finds it
    # again in the next row. Columns that follow from others are formed after the move.
    bill = [MONTH_COLUMN, "property_id", "payment_method", "customer_id", "transaction_ts", "transaction_id"]
    moved = df.select(*bill, "line_id", "quantity", "amount_per", "description").hint("rebalance", F.col(MONTH_COLUMN))
    return moved.withColumns({
        "date_key": date_key("transaction_ts"),
        "line_total": F.col("amount_per") * F.col("quantity")}).select(*df.columns)


# ---------------------------------------------------------------- full refresh

def stored_fact(name: str, sources: Sources, since=None, until=None,
                 loaded: DataFrame | None = None) -> DataFrame:
    """A fact as stored: its columns plus the source timestamp used for marks.

    ``loaded`` holds the ids of gift orders that are dealt with already.
    """
    s = sources
    if name == "fact_revenue":
        return facts.fact_revenue(s.folio, s.folio_line, s.hotel, s.guest, since, until,
                                  with_source_ts=True)
    if name == "fact_gift_shop_sales":
        return facts.fact_gift_shop_sales(s.gift_order, s.gift_shop, s.gift_product, s.hotel,
                                          since, until, with_source_ts=True, loaded=loaded)
    if name == GIFT_REJECTS:
        return facts.gift_rejects(s.gift_order, s.gift_shop, s.gift_product, s.hotel, since, until,
                                  with_source_ts=True, loaded=loaded)
    if name == "fact_checkin":
        return facts.fact_checkin(s.stay_event, s.hotel, s.guest, since, until)
    if name == "fact_payroll":
        return facts.fact_payroll(s.paycheck, s.staff, s.hotel, since, until)
    if name == "fact_property_amenity":
        return facts.fact_property_amenity(s.hotel_amenity, s.hotel)
    raise KeyError(name)


def _mark_spec(name: str) -> dict:
    if name in MARK_COLUMNS:
        return {"max_date": MARK_COLUMNS[name]}
    if name in ("fact_checkin", "fact_payroll"):
        return {"max_date": key_to_date("date_key").cast("timestamp_ntz")}
    if name in DIMENSION_IDS:
        return {"max_id": DIMENSION_IDS[name]}
    if name == "dim_date":
        return {"max_date": F.col("full_date").cast("timestamp_ntz")}
    return {}


def write_table(store: TableStore, name: str, df: DataFrame, action: str, run_id: int | None,
           extra_marks: dict | None = None) -> dict:
    """Write one table batch; the commit is left to the caller."""
    marks = _mark_spec(name)
    prepared = df
    if name in MONTH_PARTITIONED:
        prepared = clustered(month_partitioned(prepared), name)
        # Months are few, so the set of months written is a small observed value.
        batch = store.write_batch(name, prepared, partition_by=[MONTH_COLUMN], sort_by=FACT_SORT,
                                  marks=marks, metrics={"months": F.size(F.collect_set(MONTH_COLUMN))})
    else:
        batch = store.write_batch(name, prepared, marks=marks)
    entry = {"table_name": name, "action": action, "status": "Success", "run_id": run_id,
             "source_table": SOURCE_OF.get(name), **batch}
    if extra_marks:
        entry.update(extra_marks)
    if action == "append" and entry["rows"] == 0 and store.batches(name):
        # Nothing new: keep the log from listing empty folders (the schema is
        # already known from an earlier batch).
        entry["batch_path"] = None
    return entry


def _write_gifts(sources: Sources, store: TableStore, action: str, run_id: int | None,
                 **new_only) -> list[dict]:
    """Write gift sales, then gift rejects, from order lines that are resolved once for both."""
    s = sources
    lines = facts.gift_lines(s.gift_order, s.gift_shop, s.gift_product, s.hotel, **new_only).persist()
    try:
        sales = write_table(store, "fact_gift_shop_sales", facts.sold_lines(lines, True), action, run_id)
        rejects = write_table(store, GIFT_REJECTS, facts.rejected_lines(lines, True), action, run_id)
    finally:
        lines.unpersist()
    return [sales, rejects]


def _write_dated(sources: Sources, store: TableStore, run_id: int | None) -> list:
    """Tasks that write the dated facts and the gift rejects anew; each returns its commit entries."""
    return [lambda: _write_gifts(sources, store, "replace", run_id)] + [
        lambda n=name: [write_table(store, n, stored_fact(n, sources), "replace", run_id)]
        for name in MONTH_PARTITIONED if name != "fact_gift_shop_sales"]


def full_refresh(sources: Sources, store: TableStore, calendar_start=CALENDAR_START,
                 calendar_end=CALENDAR_END, run_id: int | None = None,
                 notes: str | None = None) -> DataFrame:
    """Rebuild all thirteen tables and the gift rejects; reset the load marks.

    Each table is written to a new batch and all of them are committed by a
    single append to the commit log, so readers switch from the old
    warehouse to the new one at once. Returns one row per warehouse table
    with its row count and ``OK``/``EMPTY``.
    """
    spark = sources.spark
    derived = DerivedWarehouse(sources, calendar_start, calendar_end)
    tasks = _write_dated(sources, store, run_id) + [
        lambda n=name: [write_table(store, n, derived.table(n), "replace", run_id)]
        for name in DIMENSION_TABLES + ("fact_property_amenity",)]
    entries = [e for written in run_concurrently(tasks) for e in written]
    store.commit([{**e, "notes": notes} for e in entries])
    return counts_frame(spark, [(e["table_name"], e["rows"]) for e in entries
                                if e["table_name"] in WAREHOUSE_TABLES])


def run_concurrently(tasks: list, workers: int = 8) -> list:
    """Run independent table writes as concurrent Spark jobs; results in task order.

    Small tables leave most cores idle when written one after another;
    submitted together, their tasks share the cluster's slots.
    """
    with ThreadPoolExecutor(max_workers=min(workers, max(len(tasks), 1))) as pool:
        return list(pool.map(lambda task: task(), tasks))


COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
])


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    rows = [(name, int(n), "OK" if n > 0 else "EMPTY") for name, n in counts]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def table_counts(wh) -> DataFrame:
    """Rows per warehouse table, flagged ``OK`` or ``EMPTY``.

    One aggregate per table, stacked; each count is a separate scan.
    """
    frames = [wh.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in WAREHOUSE_TABLES]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    return stacked.select("table_name", "row_count",
                          F.when(F.col("row_count") > 0, "OK").otherwise("EMPTY").alias("status"))


# ------------------------------------------------------------------ load state

LOAD_STATE_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("last_load_date", T.TimestampType()),
    T.StructField("last_load_max_id", T.LongType()),
    T.StructField("last_load_max_date", T.TimestampNTZType()),
    T.StructField("last_load_rows", T.LongType()),
    T.StructField("total_rows_loaded", T.LongType()),
    T.StructField("status", T.StringType()),
])


def current_marks(store: TableStore) -> dict[str, dict]:
    """Per warehouse table: latest id and date marks, rows of the last batch, cumulative rows.

    Marks are the maximum over every commit since the table's last replace,
    so they never move back.
    """
    state: dict[str, dict] = {}
    for row in store._commits():
        name = row["table_name"]
        if name not in SOURCE_OF and name != "dim_date":
            continue
        if row["action"] == "replace" or name not in state:
            state[name] = {"max_id": None, "max_date": None, "total": 0, "last_rows": 0,
                           "committed_at": None, "status": None}
        st = state[name]
        if row["max_id"] is not None:
            st["max_id"] = row["max_id"] if st["max_id"] is None else max(st["max_id"], row["max_id"])
        if row["max_date"] is not None:
            st["max_date"] = row["max_date"] if st["max_date"] is None else max(st["max_date"], row["max_date"])
        st["total"] += int(row["rows"] or 0)
        st["last_rows"] = int(row["rows"] or 0)
        st["committed_at"] = row["committed_at"]
        st["status"] = row["status"]
    return state


def load_state(store: TableStore) -> DataFrame:
    """One row per (source table, warehouse table) with the current marks."""
    marks = current_marks(store)
    rows = []
    for source, target in LOAD_PAIRS:
        st = marks.get(target)
        if st is None:
            continue
        rows.append((source, target, st["committed_at"], st["max_id"], st["max_date"],
                     st["last_rows"], st["total"], st["status"]))
    return store.spark.createDataFrame(rows, LOAD_STATE_SCHEMA)


def gift_order_ids(store: TableStore, *tables: str) -> DataFrame | None:
    """Ids of the gift orders that stored tables hold; None before the first load."""
    parts = [store.read(t).select(F.col("transaction_id").alias("id")) for t in tables if store.has(t)]
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


def load_dimensions(sources: Sources, store: TableStore, run_id: int | None = None,
                    calendar_end=CALENDAR_END, notes: str | None = None) -> None:
    """Append rows that the dimensions lack, and extend the calendar to its requested end."""
    marks = current_marks(store)
    s = sources

    def mark(name: str, kind: str):
        return marks[name][kind] if name in marks else None

    def new_rows(name: str, build, source: DataFrame, by_id: bool) -> dict:
        stored = store.read(name) if store.has(name) else None
        # Keys are dense from 1 and insert-only, so the largest key is the row count.
        offset = int(mark(name, "total") or 0)
        since = (mark(name, "max_id"),) if by_id else ()
        return write_table(store, name, build(source, stored, *since, offset), "append", run_id)

    # Calendar: extend past its last day when the requested end is later.
    end = dt.date.fromisoformat(calendar_end) if isinstance(calendar_end, str) else calendar_end
    last = mark("dim_date", "max_date")
    entries = []
    if not store.has("dim_date"):
        entries.append(write_table(store, "dim_date", dims.dim_date(sources.spark, CALENDAR_START, end),
                              "replace", run_id))
    elif last is None or last.date() < end:
        start = last.date() + dt.timedelta(days=1) if last else dt.date.fromisoformat(CALENDAR_START)
        entries.append(write_table(store, "dim_date", dims.dim_date(sources.spark, start, end), "append", run_id))

    entries += run_concurrently([
        lambda: new_rows("dim_property", dims.dim_property, s.hotel, True),
        lambda: new_rows("dim_customer", dims.dim_customer, s.guest, True),
        lambda: new_rows("dim_product", dims.dim_product, s.folio_line, False),
        lambda: new_rows("dim_employee", dims.dim_employee, s.staff, True),
        lambda: new_rows("dim_amenity", dims.dim_amenity, s.hotel_amenity, False),
        lambda: new_rows("dim_shop", dims.dim_shop, s.gift_shop, False),
        lambda: new_rows("dim_gift_product", dims.dim_gift_product, s.gift_product, False),
    ])
    store.commit([{**e, "notes": notes} for e in entries])


def incremental_load(sources: Sources, store: TableStore, run_id: int | None = None,
                     calendar_end=CALENDAR_END, notes: str | None = None) -> DataFrame:
    """Append only source rows past the stored marks; dimensions first, then facts.

    A warehouse with no marks is loaded in full. Each table's batch commits
    with its new mark in one log row, so a crash between tables leaves every
    committed table consistent with its mark and a retry adds no duplicates.
    Returns the load state after the run. ``notes`` are kept with its commits.
    """
    marks = current_marks(store)
    s = sources

    def since_date(name: str):
        return marks[name]["max_date"] if name in marks else None

    load_dimensions(sources, store, run_id, calendar_end, notes)

    def load_dated(name: str) -> dict:
        mark = since_date(name)
        if name != "fact_revenue" and isinstance(mark, dt.datetime):
            mark = mark.date()
        return write_table(store, name, stored_fact(name, s, since=mark), "append", run_id)

    def load_gift() -> list[dict]:
        gift_mark = since_date("fact_gift_shop_sales")
        loaded = gift_order_ids(store, "fact_gift_shop_sales", GIFT_REJECTS)
        return _write_gifts(s, store, "append", run_id, since=gift_mark, loaded=loaded)

    def load_pairs() -> dict:
        stored = store.read("fact_property_amenity") if store.has("fact_property_amenity") else None
        pairs = facts.fact_property_amenity(s.hotel_amenity, s.hotel, stored)
        return write_table(store, "fact_property_amenity", pairs, "append", run_id)

    done = run_concurrently([lambda: load_dated("fact_revenue"), lambda: load_dated("fact_checkin"),
                             lambda: load_dated("fact_payroll"), load_gift, load_pairs])
    entries = [e for item in done for e in (item if isinstance(item, list) else [item])]
    store.commit([{**e, "notes": notes} for e in entries])
    return load_state(store)


# ------------------------------------------------------------ single tables

TABLE_COLUMNS = {
    "dim_date": dims.DIM_DATE_COLUMNS,
    "dim_property": dims.DIM_PROPERTY_COLUMNS,
    "dim_customer": dims.DIM_CUSTOMER_COLUMNS,
    "dim_product": dims.DIM_PRODUCT_COLUMNS,
    "dim_employee": dims.DIM_EMPLOYEE_COLUMNS,
    "dim_amenity": dims.DIM_AMENITY_COLUMNS,
    "dim_shop": dims.DIM_SHOP_COLUMNS,
    "dim_gift_product": dims.DIM_GIFT_PRODUCT_COLUMNS,
    "fact_revenue": facts.FACT_REVENUE_COLUMNS,
    "fact_checkin": facts.FACT_CHECKIN_COLUMNS,
    "fact_gift_shop_sales": facts.FACT_GIFT_COLUMNS,
    "fact_payroll": facts.FACT_PAYROLL_COLUMNS,
    "fact_property_amenity": facts.FACT_PROPERTY_AMENITY_COLUMNS,
    GIFT_REJECTS: facts.GIFT_REJECT_COLUMNS,
}


def rebuild_table(sources: Sources, store: TableStore, name: str, run_id: int | None = None,
                  calendar_start=CALENDAR_START, calendar_end=CALENDAR_END) -> DataFrame:
    """Replace one warehouse table (and its load mark) from the sources; return it as stored.

    Rebuilding gift sales also replaces the gift rejects, since both come
    from the same orders and share one mark.
    """
    derived = DerivedWarehouse(sources, calendar_start, calendar_end)
    if name in ("fact_gift_shop_sales", GIFT_REJECTS):
        store.commit(_write_gifts(sources, store, "replace", run_id))
    elif name in MONTH_PARTITIONED:
        store.commit([write_table(store, name, stored_fact(name, sources), "replace", run_id)])
    else:
        store.commit([write_table(store, name, derived.table(name), "replace", run_id)])
    return StoredWarehouse(store).table(name).select(*TABLE_COLUMNS[name])


def cluster_fact_tables(sources: Sources, store: TableStore, run_id: int | None = None) -> DataFrame:
    """Rewrite the four dated facts partitioned by month and sorted by date then property.

    Returns each fact's row count and number of month partitions, both
    observed while the rewrite runs.
    """
    spark = sources.spark
    entries = [e for written in run_concurrently(_write_dated(sources, store, run_id)) for e in written]
    store.commit(entries)
    parts = [(e["table_name"], int(e["rows"]), int(e.get("months") or 0)) for e in entries
             if e["table_name"] in MONTH_PARTITIONED]
    return spark.createDataFrame(parts, "table_name string, row_count bigint, month_partitions bigint")


def late_row_catchup(sources: Sources, store: TableStore, lookback_days: int = 7,
                     run_id: int | None = None) -> DataFrame:
    """Append late rows dated within ``lookback_days`` up to the stored mark, each once.

    Candidate rows fall in ``(mark - lookback, mark]`` and are built exactly
    as the fact defines them; rows whose source identity (bill line, stay
    event, gift order line) is already in the fact are dropped by an
    anti-join. For bill lines and stay events it reads only the window's
    days of the fact. A line of a gift order that could not load before,
    because its product was unknown, loads too. Marks do not move.
    """
    spark = sources.spark
    marks = current_marks(store)
    stored = StoredWarehouse(store)
    plans = (("fact_revenue", ["line_id"]), ("fact_checkin", ["event_id"]),
             ("fact_gift_shop_sales", ["transaction_id", "line_no"]))
    results = []
    for name, identity in plans:
        mark = (marks.get(name) or {}).get("max_date")
        if mark is None:
            results.append((name, 0))
            continue
        low = mark - dt.timedelta(days=lookback_days)
        # ``since`` is exclusive; step just below the window's first instant.
        if name == "fact_checkin":
            since, until = low.date() - dt.timedelta(days=1), mark.date()
        else:
            since, until = low - dt.timedelta(microseconds=1), mark
        late = stored_fact(name, sources, since=since, until=until)
        lo_key = low.year * 10000 + low.month * 100 + low.day
        existing = stored.table(name)
        # Copies of a gift order may carry other dates, so its lines are compared with all loaded ones.
        if name != "fact_gift_shop_sales":
            existing = existing.where((F.col(MONTH_COLUMN) >= lo_key // 100) & (F.col("date_key") >= lo_key))
        existing = existing.select(*identity)
        new_rows = late.join(existing, identity, "left_anti")
        entry = write_table(store, name, new_rows, "append", run_id)
        entry["max_date"] = None
        entry["max_id"] = None
        store.commit([entry])
        results.append((name, int(entry["rows"])))
    return spark.createDataFrame(results, "fact_table string, rows_added bigint")


def run_counts(store: TableStore, run_id: int) -> DataFrame:
    """Rows each warehouse table holds after a full refresh run, from its commits."""
    rows = {r["table_name"]: int(r["rows"] or 0) for r in store._commits()
            if r["run_id"] == run_id and r["table_name"] in WAREHOUSE_TABLES}
    return counts_frame(store.spark, [(name, rows.get(name, 0)) for name in WAREHOUSE_TABLES])


# ----------------------------------------------------------- reference SQL
# Row counts of a full build with the default calendar, in DuckDB SQL.

_FACT_CTES = (
    "fact_revenue AS (" + facts.FACT_REVENUE_SQL + "),\n"
    "fact_checkin AS (" + facts.FACT_CHECKIN_SQL + "),\n"
    "fact_gift_shop_sales AS (" + facts.FACT_GIFT_SHOP_SALES_SQL + "),\n"
    "fact_payroll AS (" + facts.FACT_PAYROLL_SQL + "),\n"
    "fact_property_amenity AS (" + facts.FACT_PROPERTY_AMENITY_SQL + ")\n"
)

TABLE_COUNTS_SQL = "WITH " + _FACT_CTES + """,
c AS (
  SELECT 'dim_date' AS table_name, 4018 AS n
  UNION ALL SELECT 'dim_property', COUNT(*) FROM hotel
  UNION ALL SELECT 'dim_customer', COUNT(*) FROM guest
  UNION ALL SELECT 'dim_product', COUNT(DISTINCT description) FROM folio_line
  UNION ALL SELECT 'dim_employee', COUNT(*) FROM staff
  UNION ALL SELECT 'dim_amenity', COUNT(DISTINCT amenity_id) FROM hotel_amenity
  UNION ALL SELECT 'dim_shop', COUNT(*) FROM gift_shop
  UNION ALL SELECT 'dim_gift_product', COUNT(*) FROM gift_product
  UNION ALL SELECT 'fact_revenue', COUNT(*) FROM fact_revenue
  UNION ALL SELECT 'fact_checkin', COUNT(*) FROM fact_checkin
  UNION ALL SELECT 'fact_gift_shop_sales', COUNT(*) FROM fact_gift_shop_sales
  UNION ALL SELECT 'fact_payroll', COUNT(*) FROM fact_payroll
  UNION ALL SELECT 'fact_property_amenity', COUNT(*) FROM fact_property_amenity
)
SELECT table_name, CAST(n AS BIGINT) AS row_count, CASE WHEN n > 0 THEN 'OK' ELSE 'EMPTY' END AS status
FROM c
"""

CLUSTER_FACT_TABLES_SQL = "WITH " + _FACT_CTES + """,
c AS (
  SELECT 'fact_revenue' AS table_name, COUNT(*) AS n, COUNT(DISTINCT date_key // 100) AS m FROM fact_revenue
  UNION ALL SELECT 'fact_checkin', COUNT(*), COUNT(DISTINCT date_key // 100) FROM fact_checkin
  UNION ALL SELECT 'fact_gift_shop_sales', COUNT(*), COUNT(DISTINCT date_key // 100) FROM fact_gift_shop_sales
  UNION ALL SELECT 'fact_payroll', COUNT(*), COUNT(DISTINCT date_key // 100) FROM fact_payroll
)
SELECT table_name, CAST(n AS BIGINT) AS row_count, CAST(m AS BIGINT) AS month_partitions FROM c
"""
