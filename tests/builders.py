"""Row builders for hand-made source tables.

All names, addresses and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def hotel(id, name=None, city="Lakeside", state="ST"):
    return (id, name or f"Hotel {id}", f"{id} Main St", city, state, "00000", f"h{id}@example.test",
            f"h{id}.example.test", "555-0100")


def guest(id, first="Pat", last="Doe", state="ST", email=None):
    return (id, first, last, email if email is not None else f"g{id}@example.test", "555-0101",
            f"{id} Side St", "Lakeside", state, "00000")


def stay(id, customer, code, prop, day):
    return (id, customer, code, prop, day)


def folio(id, ts, customer, hotel_id, amount="100.00", method="Visa"):
    return (id, ts, customer, hotel_id, Decimal(amount), method, None)


def line(id, bill, description, amount_per, quantity=1):
    return (id, bill, description, Decimal(amount_per), quantity)


def staff(id, prop=1):
    return (id, "Sam", "Lee", "1 Work St", "Lakeside", "ST", "00000", f"s{id}@example.test", "555-0102",
            "Clerk", 3_000_000, "000-00-0000", prop, "full_time")


def paycheck(id, employee, prop, pay_date, gross=100_000):
    start = pay_date - dt.timedelta(days=17)
    return (id, employee, prop, start, start + dt.timedelta(days=13), pay_date, Decimal("80.00"),
            Decimal("0.00"), gross, 10_000, 5_000, 6_200, 1_450, gross - 22_650)


def amenity(id, prop, amenity_id, key="pool", name="Pool"):
    return (id, prop, amenity_id, key, name, "recreation", "Recreation")


def shop(id, located_at, name="Shop"):
    return (id, name, "Lakeside", "ST", "00000", located_at, dt.datetime(2020, 1, 1))


def product(id, name, price=5.0, category="Snacks"):
    return (id, name, price, category)


def order(id, store, ts, items, method="card", status="completed", payment=True):
    pay = (method, status) if payment else None
    return (id, store, ts, None, pay, items)


def item(description, amount_per=5.0, quantity=1):
    return (description, amount_per, quantity)


def shopper(id, first, last, state):
    return (id, first, last, None, state, None)


D = dt.date
TS = dt.datetime
