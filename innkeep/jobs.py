"""One entry point per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the source tables as ``<table>.parquet``. Reports are
lazy plans over the warehouse derived from those tables. Jobs that write
(dimensions, facts, loads, streams, the mirror, the open dataset) use a
warehouse folder under ``spark.innkeep.warehouse.root`` (default: Spark's
``spark.sql.warehouse.dir``), one per source folder, and return what they
wrote as it now stands.

Dashboard jobs take a ``ReportFilter`` too; without one they cover the revenue
date bounds, every property and the top 10.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators.filters import ReportFilter
from innkeep.operators.partitions import tasks_for
from innkeep.plans import (
    analytics, arrivals, dashboard, dimensions, governance, mirror, new_files, open_data, profiling, quality,
    repairs, revenue_reports, statements, stays,
)
from innkeep.plans import document_fields as fields
from innkeep.plans import source_reports as src_reports
from innkeep.plans import warehouse as whmod
from innkeep.plans import warehouse_reports as wh_reports
from innkeep.plans.facts import FACT_CHECKIN_COLUMNS, FACT_GIFT_COLUMNS
from innkeep.session import warehouse_root
from innkeep.sources.schemas import DOCUMENT_TABLES, RELATIONAL_TABLES, SOURCE_TABLES
from innkeep.sources.store import TableStore
from innkeep.sources.tables import Sources
from innkeep.streaming import facts as streams
from innkeep.streaming import warehouse as streaming_warehouse


# ----------------------------------------------------------------- context

def sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.parquet(spark, source_dir)


def derived(spark: SparkSession, source_dir: str) -> whmod.DerivedWarehouse:
    return whmod.DerivedWarehouse(sources(spark, source_dir))


def _path(source_dir: str) -> str:
    return os.path.abspath(source_dir) if "://" not in source_dir else source_dir.rstrip("/")


def _name(source_dir: str, *state: str) -> str:
    digest = hashlib.sha1("|".join((_path(source_dir), *state)).encode()).hexdigest()[:10]
    return f"{os.path.basename(_path(source_dir)) or 'source'}-{digest}"


def _state(spark: SparkSession, source_dir: str) -> str:
    """The source files of a folder as they are now; it changes when one of them does."""
    context, parts = spark.sparkContext, []
    for name in SOURCE_TABLES:
        target = context._jvm.org.apache.hadoop.fs.Path(f"{_path(source_dir)}/{name}.parquet")
        files = target.getFileSystem(context._jsc.hadoopConfiguration())
        if files.exists(target):
            parts.append(f"{name}:{files.getContentSummary(target).getLength()}:"
                         f"{files.getFileStatus(target).getModificationTime()}")
    return "files:" + hashlib.sha1("|".join(parts).encode()).hexdigest()


def _first_file(spark: SparkSession, source_dir: str, table: str) -> str:
    """The oldest file of a table. New files leave it as it is; a table that was replaced has another."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{_path(source_dir)}/{table}.parquet"))
    oldest = files.select("modificationTime", "path", "length").orderBy("modificationTime", "path").first()
    return "|".join(map(str, oldest or ()))


def store_for(spark: SparkSession, source_dir: str, area: str = "warehouse") -> TableStore:
    """The persistent store of one area for a source folder.

    The warehouse stays in place when source files change, so that it can be kept current by
    incremental loads. Copies of the sources (mirror, open data) start anew when a file changes.
    """
    state = () if area == "warehouse" else (_state(spark, source_dir),)
    root = f"{warehouse_root(spark)}/{_name(source_dir, *state)}/{area}"
    if area == "mirror":
        return mirror.mirror_store(spark, root)
    return TableStore(spark, root)


def stream_store(spark: SparkSession, source_dir: str, area: str, table: str) -> TableStore:
    """The store and checkpoint folder of a stream, which it resumes while files are only added."""
    place = _name(source_dir, _first_file(spark, source_dir, table))
    return TableStore(spark, f"{warehouse_root(spark)}/{place}/{area}")


def fresh_store(spark: SparkSession, source_dir: str, area: str) -> TableStore:
    """A new, empty store for a job that must start from nothing."""
    root = f"{warehouse_root(spark)}/{_name(source_dir)}/{area}-{uuid.uuid4().hex[:12]}"
    return TableStore(spark, root)


def loaded_warehouse(spark: SparkSession, source_dir: str) -> TableStore:
    """The persistent warehouse; loaded in full first unless its last load saw the files as they are."""
    store, state = store_for(spark, source_dir), _state(spark, source_dir)
    seen = [r["notes"] for r in store._commits() if (r["notes"] or "").startswith("files:")]
    if seen[-1:] != [state] or not all(store.has(t) for t in whmod.WAREHOUSE_TABLES):
        governance.governed_run(sources(spark, source_dir), store, "full", state)
    return store


# ------------------------------------------------------- discovery reports

def monthly_card_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return src_reports.monthly_card_revenue(s.folio, s.hotel)


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return src_reports.revenue_by_product(sources(spark, source_dir).folio_line)


def monthly_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return src_reports.monthly_checkins(s.stay_event, s.hotel)


def customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return src_reports.customer_spend(s.folio, s.guest)


def avg_room_price(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return src_reports.avg_room_price(s.table("room_type"), s.table("property_rooms"))


def payment_method_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return src_reports.payment_method_usage(sources(spark, source_dir).folio)


# ----------------------------------------------------------- mirror reports

def _mirrored(spark: SparkSession, source_dir: str, *tables: str) -> TableStore:
    """The mirror, with the given collections in it; those that it lacks are written first."""
    store = store_for(spark, source_dir, "mirror")
    missing = [t for t in tables if not store.has(t)]
    if missing:
        s = sources(spark, source_dir)
        mirror.mirror_to_documents(spark, {t: s.table(t) for t in missing}, store)
    return store


def mirror_to_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return mirror.mirror_to_documents(spark, {t: s.table(t) for t in RELATIONAL_TABLES},
                                      store_for(spark, source_dir, "mirror"), clean=True)


def reconcile_mirror_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return mirror.reconcile_counts({t: s.table(t) for t in RELATIONAL_TABLES},
                                   _mirrored(spark, source_dir, *RELATIONAL_TABLES))


def doc_monthly_card_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return mirror.doc_monthly_card_revenue(_mirrored(spark, source_dir, "folio", "hotel"))


def doc_revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return mirror.doc_revenue_by_product(_mirrored(spark, source_dir, "folio_line"))


def doc_monthly_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    return mirror.doc_monthly_checkins(_mirrored(spark, source_dir, "stay_event", "hotel"))


# -------------------------------------------------------- warehouse reports

def monthly_property_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh_reports.monthly_property_revenue(derived(spark, source_dir))


def checkins_by_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh_reports.checkins_by_day_type(derived(spark, source_dir))


def hotel_vs_gift_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh_reports.hotel_vs_gift_revenue(derived(spark, source_dir))


def gift_categories_by_property(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh_reports.gift_categories_by_property(derived(spark, source_dir))


def top_property_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh_reports.top_property_trend(derived(spark, source_dir), n=10)


def monthly_revenue_by_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh_reports.monthly_revenue_by_room_type(derived(spark, source_dir))


def revenue_mix_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh_reports.revenue_mix_totals(derived(spark, source_dir))


# --------------------------------------------------------------- dashboard

def revenue_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.revenue_date_bounds(derived(spark, source_dir))


def property_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.property_names(derived(spark, source_dir))


def kpi_revenue(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.kpi_revenue(derived(spark, source_dir), chosen)


def kpi_checkins(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.kpi_checkins(derived(spark, source_dir), chosen)


def kpi_yoy_revenue(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.kpi_yoy_revenue(derived(spark, source_dir), chosen)


def revenue_trend(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.revenue_trend(derived(spark, source_dir), chosen)


def payment_mix(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.payment_mix(derived(spark, source_dir), chosen)


def top_properties(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.top_properties(derived(spark, source_dir), chosen)


def kpi_payroll(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.kpi_payroll(derived(spark, source_dir), chosen)


def labor_cost_by_property(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.labor_cost_by_property(derived(spark, source_dir), chosen)


def top_checkins_by_day_type(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.top_checkins_by_day_type(derived(spark, source_dir), chosen)


def kpi_gift_share(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.kpi_gift_share(derived(spark, source_dir), chosen)


def top_hotel_vs_gift(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.top_hotel_vs_gift(derived(spark, source_dir), chosen)


def gift_category_revenue(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.gift_category_revenue(derived(spark, source_dir), chosen)


def amenities_vs_revenue(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.amenities_vs_revenue(derived(spark, source_dir), chosen)


def checkin_heatmap(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.checkin_heatmap(derived(spark, source_dir), chosen)


def dashboard_snapshot(spark: SparkSession, source_dir: str, chosen: ReportFilter = ReportFilter()) -> DataFrame:
    return dashboard.dashboard_snapshot(whmod.StoredWarehouse(loaded_warehouse(spark, source_dir)), chosen)


# ---------------------------------------------------- dimensions and facts

def _rebuild(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return whmod.rebuild_table(sources(spark, source_dir), store_for(spark, source_dir), name)
    job.__name__ = name
    job.__doc__ = f"Rebuild ``{name}`` in the warehouse from the sources and return it as stored."
    return job


dim_property = _rebuild("dim_property")
dim_customer = _rebuild("dim_customer")
dim_product = _rebuild("dim_product")
dim_employee = _rebuild("dim_employee")
dim_amenity = _rebuild("dim_amenity")
dim_shop = _rebuild("dim_shop")
dim_gift_product = _rebuild("dim_gift_product")
fact_revenue = _rebuild("fact_revenue")
fact_checkin = _rebuild("fact_checkin")
fact_gift_shop_sales = _rebuild("fact_gift_shop_sales")
gift_rejects = _rebuild("gift_rejects")
fact_payroll = _rebuild("fact_payroll")
fact_property_amenity = _rebuild("fact_property_amenity")


def cluster_fact_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return whmod.cluster_fact_tables(sources(spark, source_dir), store_for(spark, source_dir))


# -------------------------------------------------------------------- loads

def full_refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    store = store_for(spark, source_dir)
    run = governance.governed_run(s, store, "full", _state(spark, source_dir)).first()
    return whmod.run_counts(store, run["run_id"])


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    state = whmod.incremental_load(sources(spark, source_dir), store_for(spark, source_dir),
                                   notes=_state(spark, source_dir))
    return state.select("source_table", "target_table", "last_load_max_id", "last_load_max_date",
                        "last_load_rows", "total_rows_loaded", "status")


def load_new_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the rows of files added to the folder since the last such run; rows added per fact."""
    return new_files.load_new_files(spark, source_dir, store_for(spark, source_dir),
                                    notes=_state(spark, source_dir))


def replay_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return arrivals.replay_arrivals(s, s.table("arrival"), fresh_store(spark, source_dir, "replay"))


def late_row_catchup(spark: SparkSession, source_dir: str) -> DataFrame:
    store = store_for(spark, source_dir)
    if not store.has("fact_revenue"):
        store = loaded_warehouse(spark, source_dir)
    return whmod.late_row_catchup(sources(spark, source_dir), store, lookback_days=7)


def rebuild_stale_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the months of the warehouse's facts that differ from the sources."""
    return repairs.rebuild_stale_months(sources(spark, source_dir), store_for(spark, source_dir))


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return whmod.table_counts(whmod.StoredWarehouse(loaded_warehouse(spark, source_dir)))


# ------------------------------------------------------------------ streams

def _stream_job(kind: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        s = sources(spark, source_dir)
        streamed = {"revenue": "folio_line", "checkin": "stay_event", "gift": "gift_order"}[kind]
        store = stream_store(spark, source_dir, f"streams/{kind}", streamed)
        checkpoint = f"{store.root}/_checkpoint"
        # A glob, so a table stored as one file or as a folder both stream.
        base = source_dir.rstrip("/")
        if kind == "revenue":
            q = streams.revenue_stream(spark, f"{base}/folio_line.parquet*", s, store, checkpoint)
            table, cols = "fact_revenue", ["date_key", "property_id", "customer_id", "description",
                                           "transaction_id", "line_id", "amount_per", "quantity",
                                           "line_total", "payment_method"]
        elif kind == "checkin":
            q = streams.checkin_stream(spark, f"{base}/stay_event.parquet*", s, store, checkpoint)
            table, cols = "fact_checkin", FACT_CHECKIN_COLUMNS
        else:
            q = streams.gift_sales_stream(spark, f"{base}/gift_order.parquet*", s, store, checkpoint)
            table, cols = "fact_gift_shop_sales", FACT_GIFT_COLUMNS
        q.awaitTermination()
        out = streams.current_gift_rows(store, table) if kind == "gift" else store.read(table)
        if out is None:
            raise RuntimeError(f"stream wrote no {table}")
        return out.select(*cols)
    job.__name__ = f"{kind}_stream"
    return job


revenue_stream = _stream_job("revenue")
checkin_stream = _stream_job("checkin")
gift_sales_stream = _stream_job("gift")


def warehouse_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Let all arrivals reach the warehouse's facts, then report its monthly totals."""
    store = stream_store(spark, source_dir, "streams/arrivals", "arrival")
    streaming_warehouse.warehouse_stream(
        sources(spark, source_dir), f"{source_dir.rstrip('/')}/arrival.parquet*", store,
        f"{store.root}/_checkpoint").awaitTermination()
    return wh_reports.monthly_totals(whmod.StoredWarehouse(store))


# --------------------------------------------------------------- governance

def governed_run(spark: SparkSession, source_dir: str, mode: str = "full") -> DataFrame:
    return governance.governed_run(sources(spark, source_dir), store_for(spark, source_dir), mode,
                                   _state(spark, source_dir))


def validation_suite(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Apply the quality rules to the warehouse, under the id of its last run unless another is given."""
    s = sources(spark, source_dir)
    store = loaded_warehouse(spark, source_dir)
    if governance.next_run_id(store) == 1:  # loaded without a run
        governance.governed_run(s, store, "incremental", _state(spark, source_dir))
    run_id = run_id or governance.next_run_id(store) - 1
    return quality.validation_suite(s, whmod.StoredWarehouse(store), store, run_id=run_id)


def run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full run, validation, incremental run with nothing new, validation; then the history."""
    s = sources(spark, source_dir)
    store = fresh_store(spark, source_dir, "history")
    for mode in ("full", "incremental"):
        run = governance.governed_run(s, store, mode=mode).first()
        quality.validation_suite(s, whmod.StoredWarehouse(store), store, run_id=run["run_id"])
    return governance.run_history(store)


def fk_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return quality.fk_integrity(s.folio, s.folio_line, s.hotel, s.guest, dimensions.product_rows(s.folio_line))


def null_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = derived(spark, source_dir)
    return quality.null_completeness(dimensions.customer_rows(wh.sources.guest), wh.fact_revenue, wh.fact_payroll)


def date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = derived(spark, source_dir)
    return quality.date_coverage({n: wh.table(n) for n in whmod.MONTH_PARTITIONED}, wh.dim_date)


def customer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return quality.customer_overlap(s.guest, s.shopper)


def _as_stored(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The source tables with all columns that their files hold, expected or not."""
    return {t: spark.read.parquet(f"{source_dir}/{t}.parquet") for t in SOURCE_TABLES}


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_tables(_as_stored(spark, source_dir))


def document_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fields that the gift-shop documents hold, and how many documents hold each."""
    stored = _as_stored(spark, source_dir)
    return fields.document_fields({t: fields.as_documents(stored[t]) for t in DOCUMENT_TABLES})


def pii_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.pii_audit(spark, _as_stored(spark, source_dir))


# ------------------------------------------------------------- open dataset

def open_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_data.open_properties(derived(spark, source_dir))


def open_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_data.open_products(derived(spark, source_dir))


def open_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = derived(spark, source_dir)
    open_data.count_drops(wh)
    return open_data.open_transactions(wh)


def publish_open_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_data.publish_open_dataset(derived(spark, source_dir), store_for(spark, source_dir, "open"))


# ---------------------------------------------------------------- analytics

def daily_in_house(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return analytics.daily_in_house(s.stay_event, s.hotel)


def daily_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return analytics.daily_occupancy(s.stay_event, s.hotel)


def hotel_gift_revenue_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hotel_gift_revenue_correlation(derived(spark, source_dir))


def category_mix_by_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_mix_by_traffic(derived(spark, source_dir))


def revenue_per_room_by_amenity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_per_room_by_amenity(derived(spark, source_dir))


def fuzzy_customer_match(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return analytics.fuzzy_customer_match(s.guest, s.shopper)


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_reports.revenue_cube(derived(spark, source_dir))


def gift_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_reports.gift_pairs(derived(spark, source_dir))


def room_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = derived(spark, source_dir)
    return revenue_reports.room_performance(wh, wh.sources.table("property_rooms"))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = derived(spark, source_dir)
    s = wh.sources
    return revenue_reports.revenue_reconciliation(s.folio, s.folio_line, s.hotel, s.guest, wh.fact_revenue)


def guest_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return stays.guest_stays(s.stay_event, s.hotel, s.guest)


def stay_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.stay_revenue(guest_stays(spark, source_dir), derived(spark, source_dir).fact_revenue)


def property_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    return statements.property_statement(derived(spark, source_dir))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = derived(spark, source_dir)
    return statements.revenue_restatements(wh.fact_revenue, wh.sources.table("arrival"),
                                           tasks_for(wh.sources.folio_line))


def guest_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.guest_retention(derived(spark, source_dir))


def checkin_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.checkin_forecast(derived(spark, source_dir))
