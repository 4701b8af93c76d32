"""Loads that follow arrivals and new files. Small tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from innkeep import jobs
from innkeep.plans import document_fields, revenue_reports, warehouse_reports
from innkeep.plans import warehouse as whmod
from innkeep.sources.schemas import ARRIVAL, SOURCE_SCHEMAS
from innkeep.sources.store import TableStore
from innkeep.sources.tables import Sources
from innkeep.streaming.warehouse import warehouse_stream

from tests.builders import D, TS, folio, guest, hotel, item, line, order, product, shop, stay
from tests.helpers import assert_matches_sql, duck, sources_of

KEYS = {"fact_revenue": "line_id", "fact_checkin": "event_id", "fact_payroll": "payroll_id",
        "fact_gift_shop_sales": ("transaction_id", "line_no")}


def keys(frame, fact):
    columns = [KEYS[fact]] if isinstance(KEYS[fact], str) else list(KEYS[fact])
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def at(fact, row):
    if fact in whmod.MARK_COLUMNS:
        return row[whmod.MARK_COLUMNS[fact]]
    return dt.datetime.strptime(str(row["date_key"]), "%Y%m%d")


def add_files(spark, folder, **tables):
    for name, rows in tables.items():
        frame = spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def growing(spark, scratch_dir):
    folder = f"{scratch_dir}/tables"
    add_files(spark, folder, hotel=[hotel(1), hotel(2)], guest=[guest(1)],
              folio=[folio(1, TS(2024, 5, 1, 9), 1, 1), folio(2, TS(2024, 5, 2, 9), 7, 1)],
              folio_line=[line(10, 1, "Room", "100.00"), line(20, 2, "Room", "90.00")],
              stay_event=[stay(1, 1, "checkin", 1, D(2024, 5, 1))], staff=[], paycheck=[], hotel_amenity=[],
              gift_shop=[shop(1, 1)], gift_product=[product(10, "Mug")], shopper=[],
              gift_order=[order(1, 1, TS(2024, 5, 1, 12), [item("Mug"), item("Pen")])])
    return folder


def test_new_files_add_only_their_rows(spark, growing):
    def run():
        return {r.table_name: r.rows_added for r in jobs.load_new_files(spark, growing).collect() if r.rows_added}

    assert run() == {"fact_revenue": 1, "fact_checkin": 1, "fact_gift_shop_sales": 1, "gift_rejects": 1}
    assert run() == {}
    # A bill of long ago, a second line for a known bill, and a repeated event.
    add_files(spark, growing, folio=[folio(3, TS(2023, 1, 1, 9), 1, 2)],
              folio_line=[line(30, 3, "Spa", "50.00"), line(11, 1, "Bar", "5.00"), line(10, 1, "Room", "100.00")],
              stay_event=[stay(1, 1, "checkin", 1, D(2024, 5, 1))])
    assert run() == {"fact_revenue": 2}
    # A guest and a product become known: what waited for them loads.
    add_files(spark, growing, guest=[guest(7)], gift_product=[product(11, "Pen")])
    assert run() == {"fact_revenue": 1, "fact_gift_shop_sales": 1}
    assert run() == {}
    wh = whmod.StoredWarehouse(jobs.store_for(spark, growing))
    full = whmod.DerivedWarehouse(Sources.parquet(spark, growing))
    for fact in KEYS:
        assert keys(wh.table(fact), fact) == sorted(set(keys(full.table(fact), fact)))
    assert wh.dim_customer.count() == 2


def test_incremental_run_adds_one_new_bill_to_the_same_warehouse(spark, growing):
    first = jobs.governed_run(spark, growing).first()
    add_files(spark, growing, folio=[folio(3, TS(2024, 6, 1, 9), 1, 2)], folio_line=[line(30, 3, "Spa", "50.00")])
    second = jobs.governed_run(spark, growing, "incremental").first()
    assert (second.run_id, second.records_processed) == (first.run_id + 1, 1)
    counts = {r.table_name: r.row_count for r in jobs.table_counts(spark, growing).collect()}
    assert counts["fact_revenue"] == 2
    jobs.validation_suite(spark, growing).collect()
    store = jobs.store_for(spark, growing)
    assert {r.run_id for r in store.read("validation_results").collect()} == {second.run_id}


def test_revenue_stream_resumes_when_a_file_is_added(spark, growing):
    assert jobs.revenue_stream(spark, growing).count() == 1
    add_files(spark, growing, folio_line=[line(11, 1, "Bar", "5.00")])
    rows = jobs.revenue_stream(spark, growing)
    assert sorted(r.line_id for r in rows.collect()) == [10, 11]


def test_line_loads_late_when_its_product_becomes_known(spark, scratch_dir):
    tables = dict(hotel=[hotel(1)], guest=[guest(1)], gift_shop=[shop(1, 1)],
                  gift_order=[order(1, 1, TS(2024, 5, 1, 12), [item("Mug"), item("Pen")])])
    store = TableStore(spark, scratch_dir)
    whmod.full_refresh(sources_of(spark, gift_product=[product(10, "Mug")], **tables), store)
    later = sources_of(spark, gift_product=[product(10, "Mug"), product(11, "Pen")], **tables)
    added = [{r.fact_table: r.rows_added for r in whmod.late_row_catchup(later, store).collect()} for _ in range(2)]
    assert [a["fact_gift_shop_sales"] for a in added] == [1, 0]
    assert keys(whmod.StoredWarehouse(store).fact_gift_shop_sales, "fact_gift_shop_sales") == [(1, 1), (1, 2)]


def test_streamed_arrivals_are_in_the_reports_once(spark, small_dir, scratch_dir):
    src, store = Sources.parquet(spark, small_dir), TableStore(spark, f"{scratch_dir}/warehouse")
    arrival = src.table("arrival")
    half = arrival.where("id % 2 = 0")
    for part in (half, arrival):  # the second file repeats all of the first
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/arrival")
        for _ in range(2):  # starting again without new files adds nothing
            warehouse_stream(src, f"{scratch_dir}/arrival", store, f"{scratch_dir}/checkpoint").awaitTermination()
    wh = whmod.StoredWarehouse(store)
    assert_matches_sql(warehouse_reports.monthly_totals(wh), duck(small_dir), warehouse_reports.ARRIVED_TOTALS_SQL)
    for name in (*KEYS, whmod.GIFT_REJECTS):
        assert wh.table(name).count() == whmod.stored_fact(name, src).count()


def test_arrived_ids_are_kept_in_the_store_not_in_memory(spark, scratch_dir):
    frame = spark.createDataFrame([(1, TS(2024, 1, 1), 7, None, None, None), (2, TS(2024, 2, 1), 7, 8, None, None)],
                                  "id long, arrived_at timestamp_ntz, folio_id long, stay_event_id long, "
                                  "paycheck_id long, gift_order_id long")
    frame.write.parquet(f"{scratch_dir}/arrival")
    store = TableStore(spark, f"{scratch_dir}/warehouse")
    query = warehouse_stream(sources_of(spark), f"{scratch_dir}/arrival", store, f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    assert not any(p["stateOperators"] for p in query.recentProgress)
    assert sorted(map(tuple, store.read("arrived_ids").collect())) == [("fact_checkin", 8), ("fact_revenue", 7)]


def test_revenue_cube_equals_plain_grouping(spark, small_dir):
    wh = whmod.DerivedWarehouse(Sources.parquet(spark, small_dir))
    assert_matches_sql(revenue_reports.revenue_cube(wh), duck(small_dir), revenue_reports.REVENUE_CUBE_SQL)


def test_fields_are_found_in_documents_alone(spark):
    texts = ['{"id":1,"tags":[],"pay":{"how":"card"},"lines":[{"q":1},{"q":"two","note":{"by":""}}]}',
             '{"id":2,"pay":{},"new.name":true}', '{"id":3,"lines":[[{"deep":1}]]}', "{}", "no document", None]
    frame = spark.createDataFrame([(t,) for t in texts], "document string")
    got = {r.path: (r.field_type, r.documents, r.share) for r in
           document_fields.document_fields({"made": frame}).collect()}
    assert got == {p: (k, n, n / 6) for p, (k, n) in {
        "id": ("bigint", 3), "tags": ("array", 1), "pay": ("object", 2), "pay.how": ("string", 1),
        "lines": ("array", 2), "lines[].q": ("bigint|string", 1), "lines[].note": ("object", 1),
        "lines[].note.by": ("string", 1), "new.name": ("boolean", 1), "lines[][].deep": ("bigint", 1)}.items()}


def test_document_fields_of_stored_tables(spark, small_dir):
    def walk(value, path=""):
        for name, inner in value.items() if isinstance(value, dict) else ():
            yield (here := f"{path}.{name}" if path else name)
            yield from walk(inner, here)
        for inner in value if isinstance(value, list) else ():
            yield from walk(inner, f"{path}[]")

    orders = document_fields.as_documents(spark.read.parquet(f"{small_dir}/gift_order.parquet"))
    want = Counter(p for r in orders.collect() for p in set(walk(json.loads(r.document))))
    got = {r.path: r.documents for r in jobs.document_fields(spark, small_dir).where(
        "collection = 'gift_order'").collect()}
    assert got == want and "line_items[].quantity" in got
