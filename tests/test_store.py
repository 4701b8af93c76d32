"""The table store under concurrent writers, and what loads write into it."""

import datetime as dt
import glob
import os
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from innkeep import jobs
from innkeep.plans import mirror, warehouse
from innkeep.sources.schemas import RELATIONAL_TABLES
from innkeep.sources.store import TableStore
from innkeep.sources.tables import Sources
from tests.builders import TS, hotel, item, order, product, shop
from tests.helpers import sources_of


def test_concurrent_stores_commit_without_losses(spark, scratch_dir):
    def append(i):
        return TableStore(spark, scratch_dir).append(f"t{i}", spark.range(i + 1))["rows"]

    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(append, range(16))) == list(range(1, 17))
    store = TableStore(spark, scratch_dir)
    assert [store.read(f"t{i}").count() for i in range(16)] == list(range(1, 17))


def test_fact_files_are_sorted_by_date_then_property(spark, scratch_dir, medium_dir):
    store = TableStore(spark, scratch_dir)
    warehouse.cluster_fact_tables(Sources.parquet(spark, medium_dir), store)
    files = glob.glob(f"{scratch_dir}/data/fact_*/**/*.parquet", recursive=True)
    assert len(files) > 50
    for name in files:
        rows = pq.ParquetFile(name).read(["date_key", "property_id"]).to_pydict()
        keys = list(zip(rows["date_key"], rows["property_id"]))
        assert keys == sorted(keys), name


def test_stored_tables_are_compressed_with_zstd(spark, scratch_dir):
    TableStore(spark, scratch_dir).replace("numbers", spark.range(10))
    files = glob.glob(f"{scratch_dir}/data/numbers/**/*.parquet", recursive=True)
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_mirror_keeps_microseconds(spark, scratch_dir):
    frame = spark.sql("SELECT 1L AS id, TIMESTAMP_NTZ '2024-05-06 07:08:09.123456' AS at")
    store = mirror.mirror_store(spark, scratch_dir)
    mirror.mirror_to_documents(spark, {"folio": frame}, store)
    assert store.read("folio").first()["at"] == dt.datetime(2024, 5, 6, 7, 8, 9, 123456)


def test_mirrored_documents_take_little_space(spark, scratch_dir):
    frame = spark.range(20_000).selectExpr("id", "id % 50 AS customer_id", "'checkin' AS event_code")
    mirror.mirror_to_documents(spark, {"stay_event": frame}, mirror.mirror_store(spark, scratch_dir))
    text = frame.selectExpr("sum(length(to_json(struct(*))))").first()[0]
    files = glob.glob(f"{scratch_dir}/data/stay_event/**/part-*", recursive=True)
    assert sum(map(os.path.getsize, files)) < text / 4


def test_mirror_report_writes_only_what_it_reads(spark, small_dir):
    folder = f"{tempfile.mkdtemp(prefix='innkeep-case-')}/tables"
    shutil.copytree(small_dir, folder)
    jobs.doc_monthly_checkins(spark, folder)
    store = jobs.store_for(spark, folder, "mirror")
    assert [t for t in RELATIONAL_TABLES if store.has(t)] == ["hotel", "stay_event"]
    assert all(r.match for r in jobs.reconcile_mirror_counts(spark, folder).collect())


def shop_sources(spark, orders):
    return sources_of(spark, hotel=[hotel(1)], gift_shop=[shop(1, located_at=1)],
                      gift_product=[product(1, "Mug")], gift_order=orders)


def test_each_gift_order_loads_once(spark, scratch_dir):
    def sold(i, when, store=1):
        return order(i, store, when, [item("Mug")])

    store = TableStore(spark, scratch_dir)
    first = [sold(1, TS(2024, 1, 10)), sold(2, TS(2024, 6, 1), store=99)]
    warehouse.incremental_load(shop_sources(spark, first), store)
    mark = warehouse.current_marks(store)["fact_gift_shop_sales"]["max_date"]
    assert mark == TS(2024, 1, 10)  # the order at an unknown shop does not move it
    later = first + [sold(1, TS(2024, 3, 1)), sold(1, TS(2024, 1, 8)), sold(3, TS(2024, 2, 1)), sold(4, None)]
    for _ in range(2):
        warehouse.incremental_load(shop_sources(spark, later), store)
        loaded = warehouse.StoredWarehouse(store)
        ids = [r[0] for r in loaded.fact_gift_shop_sales.select("transaction_id").collect()]
        assert sorted(ids) == [1, 3]
        rejects = [tuple(r) for r in loaded.gift_rejects.select("transaction_id", "reason").collect()]
        assert sorted(rejects) == [(2, "unknown_shop"), (4, "no_timestamp")]
    late = later + [sold(1, TS(2024, 1, 31)), sold(5, TS(2024, 1, 30))]
    added = {r.fact_table: r.rows_added for r in
             warehouse.late_row_catchup(shop_sources(spark, late), store).collect()}
    assert added["fact_gift_shop_sales"] == 1


def test_reports_follow_changed_source_files(spark, scratch_dir, small_dir):
    for name in glob.glob(f"{small_dir}/*.parquet"):
        table = name.rsplit("/", 1)[1]
        spark.read.parquet(name).write.parquet(f"{scratch_dir}/{table}")
    before = {r.table_name: r.row_count for r in jobs.table_counts(spark, scratch_dir).collect()}
    extra = spark.read.parquet(f"{small_dir}/hotel.parquet").limit(1).withColumn("id", F.lit(777_777).cast("long"))
    extra.withColumn("customer_email", F.lit("x")).write.mode("append").parquet(f"{scratch_dir}/hotel.parquet")
    after = {r.table_name: r.row_count for r in jobs.table_counts(spark, scratch_dir).collect()}
    assert after["dim_property"] == before["dim_property"] + 1
