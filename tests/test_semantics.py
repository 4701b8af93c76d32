"""Edge cases of load and report semantics, on small hand-made tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from innkeep.operators.filters import ReportFilter
from innkeep.plans import dashboard, facts, open_data, profiling, quality, warehouse_reports
from innkeep.plans.warehouse import DerivedWarehouse
from innkeep.sources.store import TableStore

from tests.builders import (
    D, TS, amenity, folio, guest, hotel, item, line, order, product, shop, shopper, stay,
)
from tests.helpers import sources_of


def _gift_sources(spark, orders, shops=None, products=None, hotels=None):
    return sources_of(
        spark,
        hotel=hotels or [hotel(0), hotel(1)],
        gift_shop=shops or [shop(1, 0), shop(2, None), shop(3, 7777)],
        gift_product=products or [product(10, "Mug"), product(11, "Cap"), product(12, "Cap")],
        gift_order=orders,
    )


def test_shop_locations_zero_null_and_unknown(spark):
    """A shop at hotel 0 is placed; null and unknown locations reject each order once."""
    orders = [
        order(1, 1, TS(2024, 1, 2, 9), [item("Mug"), item("Cap")]),
        order(2, 2, TS(2024, 1, 2, 9), [item("Mug"), item("Mug")]),
        order(3, 3, TS(2024, 1, 2, 9), [item("Mug")]),
        order(4, 500, TS(2024, 1, 2, 9), [item("Mug")]),
        order(5, 1, None, [item("Mug")]),
    ]
    s = _gift_sources(spark, orders)
    sales = facts.fact_gift_shop_sales(s.gift_order, s.gift_shop, s.gift_product, s.hotel)
    assert sorted((r.transaction_id, r.line_no, r.property_id) for r in sales.collect()) == [
        (1, 1, 0), (1, 2, 0)]
    rejects = facts.gift_rejects(s.gift_order, s.gift_shop, s.gift_product, s.hotel)
    assert sorted((r.transaction_id, r.line_no, r.reason) for r in rejects.collect()) == [
        (2, None, "unplaced_shop"), (3, None, "unplaced_shop"), (4, None, "unknown_shop"),
        (5, None, "no_timestamp")]


def test_shared_product_name_takes_highest_id(spark):
    s = _gift_sources(spark, [order(1, 1, TS(2024, 1, 2, 9), [item("Cap")])])
    sales = facts.fact_gift_shop_sales(s.gift_order, s.gift_shop, s.gift_product, s.hotel).collect()
    assert [(r.product_id, r.sale_amount) for r in sales] == [(12, Decimal("5.00"))]


def test_missing_payment_quantity_and_empty_lines(spark):
    """No payment gives Unknown, no quantity gives 1, an empty order gives no row and no reject."""
    orders = [
        order(1, 1, TS(2024, 1, 2, 9), [("Mug", 2.5, None)], payment=False),
        order(2, 1, TS(2024, 1, 2, 9), []),
        order(3, 1, TS(2024, 1, 2, 9), None),
        order(4, 1, TS(2024, 1, 2, 9), [("Mug", None, 2)], method=None, status="refunded"),
    ]
    s = _gift_sources(spark, orders)
    sales = {r.transaction_id: r for r in
             facts.fact_gift_shop_sales(s.gift_order, s.gift_shop, s.gift_product, s.hotel).collect()}
    assert set(sales) == {1, 4}
    assert (sales[1].payment_method, sales[1].payment_status, sales[1].quantity,
            sales[1].line_total) == ("Unknown", "Unknown", 1, Decimal("2.50"))
    assert (sales[4].payment_method, sales[4].payment_status, sales[4].sale_amount,
            sales[4].line_total) == ("Unknown", "refunded", Decimal("0.00"), Decimal("0.00"))
    assert facts.gift_rejects(s.gift_order, s.gift_shop, s.gift_product, s.hotel).count() == 0


def test_copies_of_an_order_count_once(spark):
    o = order(1, 1, TS(2024, 1, 2, 9), [item("Mug"), item("Cap")])
    other = order(1, 1, TS(2024, 1, 2, 9), [item("Mug"), item("Cap")], status="refunded")
    s = _gift_sources(spark, [o, o, other])
    sales = facts.fact_gift_shop_sales(s.gift_order, s.gift_shop, s.gift_product, s.hotel).collect()
    assert sorted(r.line_no for r in sales) == [1, 2]
    assert len({r.payment_status for r in sales}) == 1


def test_unknown_product_lines_rejected_with_position(spark):
    orders = [order(1, 1, TS(2024, 1, 2, 9), [item("Mug"), item("MUG"), (None, 1.0, 1)])]
    s = _gift_sources(spark, orders)
    rejects = facts.gift_rejects(s.gift_order, s.gift_shop, s.gift_product, s.hotel).collect()
    assert sorted((r.line_no, r.reason) for r in rejects) == [(2, "unknown_product"), (3, "unknown_product")]


def _hotel_sources(spark, bills, lines, **more):
    return sources_of(spark, hotel=more.pop("hotels", [hotel(1, "Alpha"), hotel(2, "Beta")]),
                      guest=more.pop("guests", [guest(1), guest(2)]), folio=bills, folio_line=lines,
                      **more)


def test_exact_cents_and_whole_dollars(spark):
    s = _hotel_sources(spark, [folio(1, TS(2024, 3, 1, 10), 1, 1)],
                       [line(1, 1, "Minibar", "10.99"), line(2, 1, "Minibar", "10.99")])
    wh = DerivedWarehouse(s)
    f = ReportFilter("2024-01-01", "2024-12-31")
    assert dashboard.kpi_revenue(wh, f).first().total_revenue == Decimal("21.98")
    assert dashboard.kpi_revenue(wh, f, whole=True).first().total_revenue == Decimal("20.00")


def test_year_over_year_without_prior_year(spark):
    s = _hotel_sources(spark, [folio(1, TS(2024, 3, 1, 10), 1, 1)], [line(1, 1, "Room", "100.00")])
    row = dashboard.kpi_yoy_revenue(DerivedWarehouse(s), ReportFilter()).first()
    assert (row.current_year, row.current_revenue, row.prior_revenue, row.pct_change) == (
        2024, Decimal("100.00"), Decimal("0.00"), 0.0)


def test_year_over_year_clipped_to_range(spark):
    bills = [folio(1, TS(2023, 2, 1, 10), 1, 1), folio(2, TS(2023, 8, 1, 10), 1, 1),
             folio(3, TS(2024, 3, 1, 10), 1, 1)]
    lines = [line(1, 1, "Room", "50.00"), line(2, 2, "Room", "100.00"), line(3, 3, "Room", "150.00")]
    wh = DerivedWarehouse(_hotel_sources(spark, bills, lines))
    row = dashboard.kpi_yoy_revenue(wh, ReportFilter("2023-06-01", "2024-12-31")).first()
    assert (row.prior_revenue, row.current_revenue, row.pct_change) == (Decimal("100.00"), Decimal("150.00"), 50.0)


def test_top_properties_ties_break_by_name(spark):
    hotels = [hotel(i, name) for i, name in enumerate(["Delta", "Alpha", "Echo", "Bravo", "Charlie", "Foxtrot"], 1)]
    bills = [folio(i, TS(2024, 1, 1, 10), 1, i) for i in range(1, 7)]
    lines = [line(i, i, "Room", "100.00") for i in range(1, 7)]
    s = _hotel_sources(spark, bills, lines, hotels=hotels)
    top = dashboard.top_properties(DerivedWarehouse(s), ReportFilter(n=5)).collect()
    assert [(r["rank"], r.property_name) for r in top] == [
        (1, "Alpha"), (2, "Bravo"), (3, "Charlie"), (4, "Delta"), (5, "Echo")]


def test_top_n_bounds_are_enforced(spark):
    s = _hotel_sources(spark, [folio(1, TS(2024, 1, 1), 1, 1)], [line(1, 1, "Room", "1.00")])
    with pytest.raises(ValueError):
        dashboard.top_properties(DerivedWarehouse(s), ReportFilter(n=31))


def test_refunded_line_counts_as_one_item(spark):
    orders = [order(1, 1, TS(2024, 1, 2, 9), [item("Mug", 4.0, 3)], status="refunded")]
    s = _gift_sources(spark, orders, hotels=[hotel(0, "Alpha")])
    rows = warehouse_reports.gift_categories_by_property(DerivedWarehouse(s)).collect()
    assert [(r.items_sold, r.revenue) for r in rows] == [(1, Decimal("12.00"))]


def test_gift_only_property_has_zero_percent(spark):
    s = sources_of(spark, hotel=[hotel(0, "Alpha")], guest=[guest(1)],
                   gift_shop=[shop(1, 0)], gift_product=[product(10, "Mug")],
                   gift_order=[order(1, 1, TS(2024, 1, 2, 9), [item("Mug")])])
    row = warehouse_reports.hotel_vs_gift_revenue(DerivedWarehouse(s)).first()
    assert (row.hotel_revenue, row.gift_revenue, row.gift_pct) == (Decimal("0.00"), Decimal("5.00"), 0.0)


def test_fk_integrity_counts_each_orphan_reference(spark):
    """One line with three orphan references fails three times; passed goes negative."""
    s = _hotel_sources(spark, [folio(1, TS(2024, 1, 1), 99, 9002)], [line(1, 1, "Ghost", "1.00")])
    dim_product = spark.createDataFrame([(1, "Room", None)], "product_key long, description string, category string")
    row = quality.fk_integrity(s.folio, s.folio_line, s.hotel, s.guest, dim_product).first()
    assert (row.records_checked, row.records_failed, row.records_passed) == (1, 3, -2)
    empty = _hotel_sources(spark, [], [])
    row = quality.fk_integrity(empty.folio, empty.folio_line, empty.hotel, empty.guest, dim_product).first()
    assert (row.records_checked, row.records_failed, row.records_passed) == (0, 0, 0)


def test_customer_overlap_ignores_case_and_padding(spark):
    s = sources_of(spark, guest=[guest(1, "A", "X", "TX"), guest(2, "B", "X", "TX")],
                   shopper=[shopper(1, " a\t", "x", "tx"), shopper(2, "C", "X", "TX"),
                            shopper(3, "", "X", "TX"), shopper(4, None, "X", "TX")])
    row = quality.customer_overlap(s.guest, s.shopper).first()
    assert (row.records_checked, row.records_passed, row.records_failed, row.both) == (4, 2, 2, 1)
    assert row.pct_of_guests == 50.0


def test_bridge_pairs_once(spark):
    s = sources_of(spark, hotel=[hotel(1)], hotel_amenity=[amenity(1, 1, 5), amenity(2, 1, 5), amenity(3, 9001, 5)])
    pairs = facts.fact_property_amenity(s.hotel_amenity, s.hotel).collect()
    assert [(r.property_id, r.amenity_id) for r in pairs] == [(1, 5)]
    again = facts.fact_property_amenity(s.hotel_amenity, s.hotel, existing=facts.fact_property_amenity(
        s.hotel_amenity, s.hotel))
    assert again.count() == 0


def test_calendar_default_range_and_missing_key(spark):
    wh = DerivedWarehouse(_hotel_sources(spark, [folio(1, TS(2031, 1, 1), 1, 1)], [line(1, 1, "Room", "1.00")]))
    assert wh.dim_date.count() == 4018
    cov = {r.fact_table: r for r in quality.date_coverage({"fact_revenue": wh.fact_revenue}, wh.dim_date).collect()}
    assert (cov["all"].records_checked, cov["all"].records_failed) == (1, 1)


def test_checkin_codes_compare_exactly(spark):
    s = sources_of(spark, hotel=[hotel(1)], guest=[guest(1)], stay_event=[
        stay(1, 1, "checkin", 1, D(2024, 1, 6)), stay(1, 1, "checkin", 1, D(2024, 1, 6)),
        stay(2, 1, "CHECKIN", 1, D(2024, 1, 6)), stay(3, 1, "check-in", 1, D(2024, 1, 6)),
        stay(4, 77, "checkin", 1, D(2024, 1, 6)), stay(5, 1, "checkin", 9, D(2024, 1, 8))])
    rows = facts.fact_checkin(s.stay_event, s.hotel, s.guest).collect()
    assert [(r.event_id, r.date_key) for r in rows] == [(1, 20240106)]
    by_type = warehouse_reports.checkins_by_day_type(DerivedWarehouse(s)).collect()
    assert [(r.day_type, r.checkin_count) for r in by_type] == [("Weekend", 1)]


def test_pii_audit_flags_each_keyword(spark):
    # Column names planted for the test.
    df = spark.createDataFrame([("a@x.test", None)], "customer_email string, note string")
    rows = profiling.pii_audit(spark, {"export": df}).collect()
    assert sorted((r.column_name, r.keyword, r.populated) for r in rows) == [
        ("customer_email", "customer", 1), ("customer_email", "email", 1)]


def test_publish_refuses_flagged_columns(spark, scratch_dir, monkeypatch):
    s = _gift_sources(spark, [order(1, 1, TS(2024, 1, 2, 9), [item("Mug")])], hotels=[hotel(0)])
    wh = DerivedWarehouse(s)
    original = open_data.open_properties
    # A planted personal-data column must stop the publish before anything is written.
    monkeypatch.setattr(open_data, "open_properties",
                        lambda w: original(w).withColumn("customer_email", original(w)["name"]))
    store = TableStore(spark, scratch_dir + "/open")
    with pytest.raises(open_data.PublishRefused):
        open_data.publish_open_dataset(wh, store)
    assert not store.has("properties")


def test_open_transactions_numbered_in_column_order(spark):
    orders = [order(2, 1, TS(2024, 1, 3, 9), [item("Mug", 5.0, 2)]),
              order(1, 1, TS(2024, 1, 2, 9), [item("Cap"), item("Mug")])]
    s = _gift_sources(spark, orders, hotels=[hotel(0)])
    rows = open_data.open_transactions(DerivedWarehouse(s)).orderBy("transaction_id").collect()
    assert [(r.transaction_id, str(r.transaction_date), r.product_id, r.quantity) for r in rows] == [
        (1, "2024-01-02", 10, 1), (2, "2024-01-02", 12, 1), (3, "2024-01-03", 10, 2)]


def test_property_list_filters_named_hotels_only(spark):
    hotels = [hotel(1, "Alpha"), hotel(2, "Beta"), hotel(3, "Alpha")]
    bills = [folio(i, TS(2024, 1, i, 10), 1, i) for i in (1, 2, 3)]
    lines = [line(i, i, "Room", f"{100 * i}.00") for i in (1, 2, 3)]
    s = _hotel_sources(spark, bills, lines, hotels=hotels)
    top = dashboard.top_properties(DerivedWarehouse(s), ReportFilter(names=("Alpha",), n=5)).collect()
    assert [(r.property_name, r.revenue) for r in top] == [("Alpha", Decimal("400.00"))]
    ranged = dashboard.top_properties(DerivedWarehouse(s), ReportFilter("2024-01-02", "2024-01-03", n=5)).collect()
    assert [(r.property_name, r.revenue) for r in ranged] == [("Alpha", Decimal("300.00")),
                                                            ("Beta", Decimal("200.00"))]


def test_dashboard_snapshot_holds_every_dataset(spark, small_dir):
    import json

    from innkeep.sources.tables import Sources

    wh = DerivedWarehouse(Sources.parquet(spark, small_dir))
    rows = dashboard.dashboard_snapshot(wh).collect()
    assert {r.dataset for r in rows} == set(dashboard.DATASETS)
    kpi = [json.loads(r.payload) for r in rows if r.dataset == "kpi_revenue"]
    direct = dashboard.kpi_revenue(wh).first()
    assert len(kpi) == 1 and kpi[0]["total_transactions"] == direct.total_transactions
