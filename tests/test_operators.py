"""Operators checked against brute-force versions on small generated rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from innkeep import jobs
from innkeep.functions.dates import date_key, key_to_date, period
from innkeep.functions.money import pct, to_cents, whole_dollars
from innkeep.functions.text import normalise
from innkeep.operators import partitions
from innkeep.operators.keys import dense_keys, dense_row_numbers
from innkeep.plans import analytics, quality
from innkeep.plans import warehouse as whmod
from innkeep.plans.warehouse import DerivedWarehouse

from tests.builders import D, TS, folio, guest, hotel, item, line, order, product, shop, shopper, stay
from tests.helpers import sources_of


def test_dense_keys_match_rank_on_numbers(spark):
    ids = random.Random(7).sample(range(-1000, 10**9), 500)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r.k for r in dense_keys(df, "id", "k", offset=10, partitions=5).collect()}
    want = {v: 10 + i + 1 for i, v in enumerate(sorted(ids))}
    assert got == want


def test_dense_keys_match_code_point_order_on_strings(spark):
    rng = random.Random(3)
    alphabet = ["a", "B", " ", "é", "z", "Room Night - ", "~", "0"]
    words = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 5))) for _ in range(400)})
    df = spark.createDataFrame([(w,) for w in words], "d string")
    got = {r.d: r.k for r in dense_keys(df, "d", "k", partitions=6).collect()}
    want = {w: i + 1 for i, w in enumerate(sorted(words, key=lambda w: w.encode("utf-8")))}
    assert got == want


def test_dense_keys_few_or_no_rows(spark):
    df = spark.createDataFrame([(5,), (1,), (3,)], "id long")
    assert sorted((r.id, r.k) for r in dense_keys(df, "id", "k").collect()) == [(1, 1), (3, 2), (5, 3)]
    empty = spark.createDataFrame([], "id long")
    assert dense_keys(empty, "id", "k").count() == 0


def test_dense_row_numbers_follow_all_columns_with_ties(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["2024-01-01", "2024-01-02"]), rng.randint(0, 3), rng.choice(["a", "b", None]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "d string, p int, m string")
    out = dense_row_numbers(df, ["d", "p", "m"], "n", partitions=5).collect()
    assert sorted(r.n for r in out) == list(range(1, 301))
    ordered = [(r.d, r.p, r.m) for r in sorted(out, key=lambda r: r.n)]

    def key(t):
        return (t[0], t[1], (0, "") if t[2] is None else (1, t[2]))

    assert ordered == sorted(ordered, key=key)


def test_column_functions(spark):
    df = spark.createDataFrame([(TS(2024, 2, 9, 23, 59), 1.005, "  Ann\t", 2024, 3)],
                               "ts timestamp_ntz, amount double, name string, y int, m int")
    r = df.select(date_key("ts").alias("k"), key_to_date(date_key("ts")).alias("d"),
                  to_cents("amount").alias("c"), whole_dollars(F.lit(-10.99).cast("decimal(10,2)")).alias("w"),
                  normalise("name").alias("n"), period("y", "m").alias("p"),
                  pct(F.lit(1), F.lit(0)).alias("z")).first()
    assert (r.k, str(r.d), str(r.c), str(r.w), r.n, r.p, r.z) == (
        20240209, "2024-02-09", "1.01", "-10.00", "ann", "2024-03", 0.0)


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_match_equals_all_pairs_comparison(spark):
    # Invented names with deliberate typos.
    firsts = ["ann", "anne", "ana", "bob", "rob", "bo", "cleo", "chloe"]
    lasts = ["smith", "smyth", "smit", "jones", "jone"]
    rng = random.Random(5)
    guests = [guest(i, rng.choice(firsts).title(), rng.choice(lasts), rng.choice(["TX", "CA"]))
              for i in range(40)]
    shoppers = [shopper(i, " " + rng.choice(firsts), rng.choice(lasts).upper(), rng.choice(["tx", "CA"]))
                for i in range(40)]
    s = sources_of(spark, guest=guests, shopper=shoppers)
    got = {(r.state, r.guest_first_name, r.guest_last_name, r.shopper_first_name, r.shopper_last_name, r.distance)
           for r in analytics.fuzzy_customer_match(s.guest, s.shopper).collect()}
    g = {(f.lower(), l.lower(), st.lower()) for _, f, l, *_, st, _z in guests}
    sh = {(f.strip().lower(), l.strip().lower(), st.strip().lower()) for _, f, l, _e, st, _t in shoppers}
    want = set()
    for gf, gl, gs in g:
        for sf, sl, ss in sh:
            d = _levenshtein(f"{gf} {gl}", f"{sf} {sl}")
            if gs == ss and d <= 1:
                want.add((gs, gf, gl, sf, sl, d))
    assert got == want


def test_daily_in_house_running_balance(spark):
    s = sources_of(spark, hotel=[hotel(1)], stay_event=[
        stay(1, 1, "checkin", 1, D(2024, 1, 1)), stay(2, 2, "checkin", 1, D(2024, 1, 1)),
        stay(2, 2, "checkin", 1, D(2024, 1, 1)), stay(3, 1, "checkout", 1, D(2024, 1, 3)),
        stay(4, 3, "checkin", 9, D(2024, 1, 2))])
    rows = [(str(r.day), r.checkins, r.checkouts, r.in_house)
            for r in analytics.daily_in_house(s.stay_event, s.hotel).collect()]
    assert rows == [("2024-01-01", 2, 0, 2), ("2024-01-02", 0, 0, 2), ("2024-01-03", 0, 1, 1)]


def test_traffic_tiers_split_earlier_tiers_larger(spark):
    hotels = [hotel(i) for i in range(1, 6)]
    shops = [shop(i, i) for i in range(1, 6)]
    events = [stay(100 * p + k, 1, "checkin", p, D(2024, 1, 1)) for p in range(1, 6) for k in range(p)]
    orders = [order(p, p, TS(2024, 1, 2, 9), [item("Mug", 1.0 * p)]) for p in range(1, 6)]
    s = sources_of(spark, hotel=hotels, guest=[guest(1)], gift_shop=shops, stay_event=events,
                   gift_product=[product(10, "Mug", category=None)], gift_order=orders)
    rows = [(r.tier, r.category, float(r.revenue), r.share)
            for r in analytics.category_mix_by_traffic(DerivedWarehouse(s)).collect()]
    assert rows == [(1, "Uncategorized", 9.0, 1.0), (2, "Uncategorized", 3.0, 1.0),
                    (3, "Uncategorized", 2.0, 1.0), (4, "Uncategorized", 1.0, 1.0)]


def test_correlation_matches_numpy(spark):
    hotels = [hotel(1), hotel(2)]
    bills = [folio(i, TS(2024, 1 + i % 4, 1), 1, 1 + i % 2) for i in range(12)]
    lines = [line(i, i, "Room", f"{10 + 7 * i}.00") for i in range(12)]
    orders = [order(i, 1 + i % 2, TS(2024, 1 + i % 3, 2), [item("Mug", 2.0 + i)]) for i in range(9)]
    s = sources_of(spark, hotel=hotels, guest=[guest(1)], folio=bills, folio_line=lines,
                   gift_shop=[shop(1, 1), shop(2, 2)], gift_product=[product(10, "Mug")], gift_order=orders)
    r = analytics.hotel_gift_revenue_correlation(DerivedWarehouse(s)).first()
    x, y = {}, {}
    for (bid, ts, _c, hid, *_), ln in zip(bills, lines):
        x[(hid, ts.month)] = x.get((hid, ts.month), 0) + float(ln[3])
    for o in orders:
        key = (o[1], o[2].month)
        y[key] = y.get(key, 0) + o[5][0][1]
    keys = sorted(set(x) | set(y))
    xs = np.array([x.get(k, 0.0) for k in keys])
    ys = np.array([y.get(k, 0.0) for k in keys])
    assert r.pairs == len(keys)
    assert abs(r.pearson_r - float(np.corrcoef(xs, ys)[0, 1])) < 1e-9


@pytest.fixture()
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def tasks_with_rows(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_all_tasks_share_the_join_of_bills_and_lines(spark, small_dir, no_broadcasts):
    assert tasks_with_rows(jobs.derived(spark, small_dir).fact_revenue) == 4


def test_large_tables_are_shared_by_more_tasks(spark, small_dir, no_broadcasts, monkeypatch):
    s = jobs.sources(spark, small_dir)
    assert partitions.tasks_for(s.folio_line) == partitions.tasks_for(spark.createDataFrame([(1,)], "id long")) == 4
    monkeypatch.setattr(partitions, "TASK_BYTES", 2048)
    tasks = partitions.tasks_for(s.folio_line)
    assert tasks > 8 and tasks_with_rows(jobs.derived(spark, small_dir).fact_revenue) == tasks


def test_restatements_read_bill_lines_once(spark, small_dir):
    plan = jobs.revenue_restatements(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len([scan for scan in plan.splitlines() if "FileScan" in scan and "amount_per" in scan]) == 1


def test_checkins_are_dealt_by_event_once(spark, small_dir):
    by_event = jobs.derived(spark, small_dir).fact_checkin.groupBy("event_id").count()
    plan = by_event._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_all_tasks_share_the_check_of_references(spark, small_dir, no_broadcasts):
    s = jobs.sources(spark, small_dir)
    assert tasks_with_rows(quality.billed_lines(s.folio, s.folio_line, s.folio_line)) == 4


def test_all_tasks_share_the_pairing_of_stays(spark, small_dir, no_broadcasts):
    assert tasks_with_rows(jobs.guest_stays(spark, small_dir)) == 4


def test_cube_forms_the_groups_of_a_guest_in_one_task(spark, small_dir):
    plan = jobs.revenue_cube(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [s for s in shuffles if "customer_id" in s and ("level" in s or "grouping_id" in s)]


def test_revenue_moves_to_its_month_without_computed_columns(spark, small_dir):
    rows = whmod.month_partitioned(whmod.stored_fact("fact_revenue", jobs.sources(spark, small_dir)))
    written = whmod.clustered(rows, "fact_revenue")
    assert written.schema == rows.schema
    assert written.exceptAll(rows).isEmpty() and rows.exceptAll(written).isEmpty()
    plan = written._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.split("RebalancePartitions")
    assert "AS line_total" in after and "line_total" not in before
