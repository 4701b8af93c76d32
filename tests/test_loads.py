"""Full and incremental loads, marks, late rows, streams and the run log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from innkeep.plans import governance, quality
from innkeep.plans import warehouse as whmod
from innkeep.sources.schemas import FOLIO_LINE, GIFT_ORDER, STAY_EVENT
from innkeep.sources.store import TableStore
from innkeep.sources.tables import Sources
from innkeep.streaming import facts as streams

from tests.builders import D, TS, folio, guest, hotel, item, line, order, product, shop, stay
from tests.helpers import sources_of


def _bills(n_days, start_id=1, hotel_id=1):
    bills, lines = [], []
    for d in range(n_days):
        bid = start_id + d
        bills.append(folio(bid, TS(2024, 1, 1 + d, 9), 1, hotel_id))
        lines.append(line(bid * 10, bid, "Room", "100.00"))
        lines.append(line(bid * 10 + 1, bid, "Minibar", "5.00", 2))
    return bills, lines


def _base(spark, bills, lines, **more):
    return sources_of(spark, hotel=[hotel(1), hotel(2)], guest=[guest(1)], folio=bills, folio_line=lines,
                      stay_event=more.pop("events", [stay(1, 1, "checkin", 1, D(2024, 1, 1))]),
                      gift_shop=[shop(1, 1)], gift_product=[product(10, "Mug")],
                      gift_order=more.pop("orders", [order(1, 1, TS(2024, 1, 1, 12), [item("Mug")])]),
                      **more)


def _fact_keys(store, name, cols):
    return sorted(tuple(r) for r in whmod.StoredWarehouse(store).table(name).select(*cols).collect())


def test_rerun_and_empty_run_add_nothing_and_keep_marks(spark, scratch_dir):
    bills, lines = _bills(3)
    # Two sales on the last day, morning and evening.
    bills.append(folio(10, TS(2024, 1, 3, 17), 1, 1))
    lines.append(line(100, 10, "Room", "90.00"))
    s = _base(spark, bills, lines)
    store = TableStore(spark, scratch_dir + "/wh")
    first = {r.target_table: r for r in whmod.incremental_load(s, store).collect()}
    assert first["fact_revenue"].last_load_rows == 7
    assert str(first["fact_revenue"].last_load_max_date) == "2024-01-03 17:00:00"
    second = {r.target_table: r for r in whmod.incremental_load(s, store).collect()}
    assert all(r.last_load_rows == 0 for r in second.values())
    for name in first:
        assert second[name].last_load_max_date == first[name].last_load_max_date
        assert second[name].last_load_max_id == first[name].last_load_max_id
        assert second[name].total_rows_loaded == first[name].total_rows_loaded
    assert whmod.StoredWarehouse(store).fact_revenue.count() == 7


def test_split_runs_equal_full_refresh(spark, scratch_dir):
    bills, lines = _bills(6)
    early = _base(spark, bills[:3], [x for x in lines if x[1] <= 3])
    everything = _base(spark, bills, lines,
                       events=[stay(1, 1, "checkin", 1, D(2024, 1, 1)), stay(2, 1, "checkin", 2, D(2024, 1, 5))],
                       orders=[order(1, 1, TS(2024, 1, 1, 12), [item("Mug")]),
                               order(2, 1, TS(2024, 1, 5, 12), [item("Mug"), item("Gone")])])
    inc = TableStore(spark, scratch_dir + "/inc")
    whmod.incremental_load(early, inc)
    whmod.incremental_load(everything, inc)
    full = TableStore(spark, scratch_dir + "/full")
    whmod.full_refresh(everything, full)
    checks = {"fact_revenue": ["line_id", "line_total"], "fact_checkin": ["event_id"],
              "fact_gift_shop_sales": ["transaction_id", "line_no", "line_total"],
              "gift_rejects": ["transaction_id", "line_no", "reason"],
              "dim_customer": ["customer_id", "customer_key"], "dim_product": ["description", "product_key"]}
    for name, cols in checks.items():
        assert _fact_keys(inc, name, cols) == _fact_keys(full, name, cols), name


def test_late_rows_load_once_inside_the_window(spark, scratch_dir):
    bills, lines = _bills(10)
    store = TableStore(spark, scratch_dir + "/wh")
    whmod.incremental_load(_base(spark, bills, lines), store)
    late_bill = [folio(50, TS(2024, 1, 7, 8), 1, 1), folio(51, TS(2023, 12, 1, 8), 1, 1)]
    late_lines = [line(500, 50, "Room", "80.00"), line(510, 51, "Room", "70.00")]
    later = _base(spark, bills + late_bill, lines + late_lines)
    state = {r.target_table: r for r in whmod.incremental_load(later, store).collect()}
    assert state["fact_revenue"].last_load_rows == 0
    added = {r.fact_table: r.rows_added for r in whmod.late_row_catchup(later, store, lookback_days=7).collect()}
    assert added["fact_revenue"] == 1
    again = {r.fact_table: r.rows_added for r in whmod.late_row_catchup(later, store, lookback_days=7).collect()}
    assert again["fact_revenue"] == 0
    ids = [r.line_id for r in whmod.StoredWarehouse(store).fact_revenue.collect()]
    assert ids.count(500) == 1 and 510 not in ids
    after = {r.target_table: r for r in whmod.load_state(store).collect()}
    assert after["fact_revenue"].last_load_max_date == state["fact_revenue"].last_load_max_date


def test_gift_mark_is_that_of_the_last_loaded_order(spark, scratch_dir):
    s = _base(spark, *_bills(1), orders=[order(1, 1, TS(2024, 1, 1, 12), [item("Mug")]),
                                         order(2, 1, TS(2024, 1, 2, 12), [item("Nope")])])
    store = TableStore(spark, scratch_dir + "/wh")
    state = {r.target_table: r for r in whmod.incremental_load(s, store).collect()}
    assert str(state["fact_gift_shop_sales"].last_load_max_date) == "2024-01-01 12:00:00"
    whmod.incremental_load(s, store)
    assert whmod.StoredWarehouse(store).gift_rejects.count() == 1


def test_uncommitted_batch_is_invisible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/wh")
    df = spark.createDataFrame([(1,)], "x long")
    store.replace("t", df)
    store.write_batch("t", spark.createDataFrame([(2,)], "x long"))  # written, never committed
    assert [r.x for r in store.read("t").collect()] == [1]
    fresh = TableStore(spark, scratch_dir + "/wh")
    assert [r.x for r in fresh.read("t").collect()] == [1]


def test_governed_run_records_failure_and_reraises(spark, scratch_dir, monkeypatch):
    s = _base(spark, *_bills(2))
    store = TableStore(spark, scratch_dir + "/wh")

    def broken(*args, **kwargs):
        raise RuntimeError("source unavailable")

    monkeypatch.setattr(whmod, "full_refresh", broken)
    with pytest.raises(RuntimeError):
        governance.governed_run(s, store, mode="full")
    history = governance.run_history(store).collect()
    assert [(r.run_id, r.status) for r in history] == [(1, "Failure")]


def test_run_history_full_then_empty_incremental(spark, scratch_dir):
    s = _base(spark, *_bills(2))
    store = TableStore(spark, scratch_dir + "/wh")
    for mode in ("full", "incremental"):
        run = governance.governed_run(s, store, mode=mode).first()
        quality.validation_suite(s, whmod.StoredWarehouse(store), store, run_id=run.run_id)
    rows = governance.run_history(store).collect()
    assert [(r.run_id, r.status, r.rules_run) for r in rows] == [(1, "Success", 4), (2, "Success", 4)]
    assert rows[0].records_processed > 0
    assert (rows[1].records_processed, rows[1].records_rejected) == (0, 0)


def _write_parts(spark, rows, schema, folder, parts):
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_revenue_stream_restarts_without_loss_or_duplicates(spark, scratch_dir):
    bills, lines = _bills(6)
    s = _base(spark, bills, lines + [line(999, 404, "Room", "1.00")])
    incoming = scratch_dir + "/incoming"
    rows = s.folio_line.collect()
    store = TableStore(spark, scratch_dir + "/wh")
    checkpoint = scratch_dir + "/ckpt"
    # Files arrive one at a time; the stream is stopped and restarted after each.
    for i in range(3):
        chunk = rows[i::3]
        spark.createDataFrame(chunk, FOLIO_LINE).coalesce(1).write.parquet(f"{incoming}/part{i}")
        q = streams.revenue_stream(spark, incoming + "/*", s, store, checkpoint)
        q.awaitTermination()
    q = streams.revenue_stream(spark, incoming + "/*", s, store, checkpoint)
    q.awaitTermination()
    got = sorted(r.line_id for r in TableStore(spark, scratch_dir + "/wh").read("fact_revenue").collect())
    want = sorted(r.line_id for r in whmod.DerivedWarehouse(s).fact_revenue.collect())
    assert got == want


def test_checkin_stream_counts_copies_once_across_batches(spark, scratch_dir):
    events = [stay(i, 1, "checkin", 1, D(2024, 1, i)) for i in range(1, 7)]
    events += [stay(3, 1, "checkin", 1, D(2024, 1, 3)), stay(8, 1, "CHECKIN", 1, D(2024, 1, 2))]
    s = _base(spark, *_bills(1), events=events)
    incoming = scratch_dir + "/incoming"
    _write_parts(spark, events, STAY_EVENT, incoming, 4)
    store = TableStore(spark, scratch_dir + "/wh")
    q = streams.checkin_stream(spark, incoming + "/*", s, store, scratch_dir + "/ckpt", max_files=1)
    q.awaitTermination()
    got = sorted(r.event_id for r in store.read("fact_checkin").collect())
    assert got == [1, 2, 3, 4, 5, 6]


def test_gift_stream_equals_batch_facts_and_rejects(spark, scratch_dir):
    orders = [order(1, 1, TS(2024, 1, 1, 12), [item("Mug"), item("Nope")]),
              order(2, 9, TS(2024, 1, 2, 12), [item("Mug")]),
              order(3, 1, TS(2024, 1, 3, 12), [item("Mug", 3.0, 2)])]
    orders.append(orders[0])
    s = _base(spark, *_bills(1), orders=orders)
    incoming = scratch_dir + "/incoming"
    _write_parts(spark, orders, GIFT_ORDER, incoming, 4)
    store = TableStore(spark, scratch_dir + "/wh")
    q = streams.gift_sales_stream(spark, incoming + "/*", s, store, scratch_dir + "/ckpt", max_files=1)
    q.awaitTermination()
    wh = whmod.DerivedWarehouse(s)
    cols = ["transaction_id", "line_no", "line_total"]
    assert sorted(tuple(r) for r in streams.current_gift_rows(store, "fact_gift_shop_sales").select(*cols).collect()) == \
        sorted(tuple(r) for r in wh.fact_gift_shop_sales.select(*cols).collect())
    rcols = ["transaction_id", "line_no", "reason"]
    assert sorted(map(str, streams.current_gift_rows(store, "gift_rejects").select(*rcols).collect())) == \
        sorted(map(str, wh.gift_rejects.select(*rcols).collect()))


def test_cluster_layout_keeps_rows_and_months(spark, scratch_dir):
    s = _base(spark, *_bills(3))
    store = TableStore(spark, scratch_dir + "/wh")
    out = {r.table_name: r for r in whmod.cluster_fact_tables(s, store).collect()}
    assert (out["fact_revenue"].row_count, out["fact_revenue"].month_partitions) == (6, 1)
    stored = whmod.StoredWarehouse(store).fact_revenue
    assert stored.where(F.col("date_month") == 202401).count() == 6


def test_document_exports_read_as_json(spark, scratch_dir, small_dir):
    """Gift documents written as JSON lines, some fields absent, give the same facts."""
    parquet = whmod.DerivedWarehouse(Sources.parquet(spark, small_dir))
    for name in ("gift_shop", "gift_product", "gift_order", "shopper"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.json(f"{scratch_dir}/docs/{name}")
    mixed = Sources.exports(spark, small_dir, scratch_dir + "/docs")
    cols = ["transaction_id", "line_no", "line_total", "payment_status"]
    got = whmod.DerivedWarehouse(mixed).fact_gift_shop_sales.select(*cols)
    want = parquet.fact_gift_shop_sales.select(*cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_mirror_omits_null_fields_and_converts_types(spark, scratch_dir):
    from innkeep.plans import mirror

    s = _base(spark, *_bills(1), events=[stay(1, 1, "checkin", 1, D(2024, 1, 5))])
    store = mirror.mirror_store(spark, scratch_dir + "/mirror")
    counts = {r.table_name: r.documents_written for r in mirror.mirror_to_documents(
        spark, {"folio": s.folio, "stay_event": s.stay_event}, store).collect()}
    assert counts == {"folio": 1, "stay_event": 1}
    text = spark.read.text(scratch_dir + "/mirror/data/folio").collect()[0].value
    assert "payment_card_stub" not in text and '"amount":100.0' in text
    event = mirror.read_collection(store, "stay_event").first()
    assert str(event.event_date) == "2024-01-05 00:00:00"
    again = mirror.reconcile_counts({"folio": s.folio}, store).first()
    assert (again.source_count, again.mirror_count, again.match) == (1, 1, True)


def test_publish_replaces_the_snapshot_as_a_whole(spark, scratch_dir):
    from innkeep.plans import open_data

    store = TableStore(spark, scratch_dir + "/open")
    first = _base(spark, *_bills(1), orders=[order(1, 1, TS(2024, 1, 1, 12), [item("Mug"), item("Mug")])])
    counts = {r.table_name: r.row_count for r in
              open_data.publish_open_dataset(whmod.DerivedWarehouse(first), store).collect()}
    assert counts == {"properties": 1, "products": 1, "transactions": 2}
    second = _base(spark, *_bills(1), orders=[order(1, 1, TS(2024, 1, 1, 12), [item("Mug")])])
    open_data.publish_open_dataset(whmod.DerivedWarehouse(second), store)
    assert TableStore(spark, scratch_dir + "/open").read("transactions").count() == 1


def test_relational_sources_over_jdbc(spark, small_dir):
    """Relational tables read through JDBC (an in-process Derby database) give the same fact."""
    url = "jdbc:derby:memory:innkeep_sources;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    parquet = Sources.parquet(spark, small_dir)
    for name in ("hotel", "guest", "folio", "folio_line"):
        parquet.table(name).write.jdbc(url, name, mode="overwrite", properties=props)
    over_jdbc = Sources.jdbc(spark, url, props, partitioning={"folio_line": ("id", 0, 10_000, 4)})
    s = parquet.replace(**{n: over_jdbc.table(n) for n in ("hotel", "guest", "folio", "folio_line")})
    cols = ["line_id", "line_total", "date_key"]
    got = whmod.DerivedWarehouse(s).fact_revenue.select(*cols).collect()
    want = whmod.DerivedWarehouse(parquet).fact_revenue.select(*cols).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
