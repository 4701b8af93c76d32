"""Stays, retention and forecasts against direct computations over made-up events."""

from __future__ import annotations

import datetime as dt
import random

from innkeep import jobs
from innkeep.plans.stays import checkin_forecast, guest_retention, guest_stays, stay_revenue
from innkeep.plans.warehouse import DerivedWarehouse
from innkeep.sources.schemas import SOURCE_SCHEMAS

from tests.builders import TS, folio, guest, hotel, line, stay
from tests.helpers import sources_of

START = dt.date(2024, 1, 1)


def random_events(seed: int) -> list[tuple]:
    """Events of few guests on few days, so that stays overlap, nest and lack partners."""
    rng = random.Random(seed)
    codes = ["checkin", "checkout", "checkout", "checkin", "CHECKIN"]
    events = [stay(i, rng.randrange(4), rng.choice(codes), rng.randrange(3),
                   START + dt.timedelta(rng.randrange(12))) for i in range(300)]
    return events + events[:40]


def paired_directly(events: list[tuple]) -> set[tuple]:
    """Walk through the checkouts in order, each closing the latest open check-in before it."""
    known = {e for e in events if e[1] in (1, 2, 3) and e[3] in (1, 2) and e[2] in ("checkin", "checkout")}
    still_open = {e for e in known if e[2] == "checkin"}
    rows = set()
    for out in sorted(known - still_open, key=lambda e: (e[4], e[0])):
        before = [e for e in still_open if e[4] < out[4] and (e[1], e[3]) == (out[1], out[3])]
        if before:
            start = max(before, key=lambda e: (e[4], e[0]))
            still_open.remove(start)
            rows.add((start[0], out[0], out[1], out[3], start[4], out[4], (out[4] - start[4]).days))
        else:
            rows.add((None, out[0], out[1], out[3], None, out[4], None))
    return rows | {(e[0], None, e[1], e[3], e[4], None, None) for e in still_open}


def known_places(spark, events):
    return sources_of(spark, hotel=[hotel(1), hotel(2)], guest=[guest(1), guest(2), guest(3)],
                      stay_event=events)


def test_stays_pair_like_a_walk_through_the_events(spark):
    events = random_events(7)
    s = known_places(spark, events)
    rows = [tuple(r) for r in guest_stays(s.stay_event, s.hotel, s.guest).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == paired_directly(events)


def test_bills_belong_to_the_latest_stay_around_them(spark):
    rng, events = random.Random(3), random_events(5)
    bills = [folio(i, TS(2024, 1, 1, 9) + dt.timedelta(rng.randrange(14)), rng.randrange(1, 4), rng.randrange(1, 3))
             for i in range(80)]
    s = known_places(spark, events).replace(
        folio=spark.createDataFrame(bills, SOURCE_SCHEMAS["folio"]),
        folio_line=spark.createDataFrame([line(i, i // 2, "Room", f"{i}.25") for i in range(160)],
                                         SOURCE_SCHEMAS["folio_line"]))
    finished = [r for r in paired_directly(events) if r[0] is not None and r[1] is not None]
    want = {r[0]: [0, 0.0] for r in finished}
    for b in bills:
        day = b[1].date()
        around = [r for r in finished if (r[2], r[3]) == (b[2], b[3]) and r[4] <= day <= r[5]]
        own = want.setdefault(max(around, key=lambda r: (r[4], r[0]))[0] if around else None, [0, 0.0])
        own[0] += 1
        own[1] += 4 * b[0] + 1.5
    got = stay_revenue(guest_stays(s.stay_event, s.hotel, s.guest), DerivedWarehouse(s).fact_revenue).collect()
    assert None in want and {r.checkin_id: [r.bills, float(r.revenue)] for r in got} == want
    assert len(got) == len(want)
    assert all(r.nights is None or r.revenue_per_night == float(r.revenue) / r.nights for r in got)


def test_every_dollar_is_in_one_row_of_the_stays(spark, odd_dir):
    rows = jobs.stay_revenue(spark, odd_dir).collect()
    fact = jobs.derived(spark, odd_dir).fact_revenue.agg({"line_total": "sum"}).first()[0]
    assert sum(r.revenue for r in rows) == fact and len({r.checkin_id for r in rows}) == len(rows)


def test_no_events(spark):
    s = known_places(spark, [])
    assert guest_stays(s.stay_event, s.hotel, s.guest).count() == 0
    assert guest_retention(DerivedWarehouse(s)).count() == 0
    assert checkin_forecast(DerivedWarehouse(s)).count() == 0


def test_forecast_learns_only_from_the_past(spark):
    cutoff = START + dt.timedelta(20)
    past = [stay(i, 1, "checkin", 1 + i % 2, START + dt.timedelta(i % 21)) for i in range(60)]
    later = [stay(100 + i, 2, "checkin", 1, cutoff + dt.timedelta(1 + i % 3)) for i in range(9)]

    def forecast(events):
        rows = checkin_forecast(DerivedWarehouse(known_places(spark, events)), 7, cutoff).collect()
        return {(r.property_id, r.day): r.forecast for r in rows}, sum(r.actual for r in rows)

    with_later, without = forecast(past + later), forecast(past)
    assert with_later[0] == without[0] and len(without[0]) == 14
    assert (with_later[1], without[1]) == (9, 0)
    assert abs(sum(without[0].values()) - 7 * 60 / 21) < 1e-9


def test_forecast_is_no_worse_than_the_plain_mean(spark, medium_dir):
    rows = jobs.checkin_forecast(spark, medium_dir).collect()
    cutoff = min(r.day for r in rows) - dt.timedelta(1)
    s = jobs.sources(spark, medium_dir)
    facts = [(r.property_id, dt.datetime.strptime(str(r.date_key), "%Y%m%d").date())
             for r in DerivedWarehouse(s).fact_checkin.collect()]
    past = [f for f in facts if f[1] <= cutoff]
    days = (cutoff - min(f[1] for f in past)).days + 1
    mean: dict[int, float] = {}
    for place, _ in past:
        mean[place] = mean.get(place, 0) + 1 / days
    plain = sum(abs(mean[r.property_id] - r.actual) for r in rows)
    assert sum(abs(r.forecast - r.actual) for r in rows) <= 1.05 * plain
