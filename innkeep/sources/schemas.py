"""Declared schemas of the source tables.

Relational extracts have fixed schemas. Gift-shop documents have no schema of
their own, so reading them with a declared one makes absent fields null,
which is how every job treats them.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
DOUBLE = T.DoubleType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HOTEL = _struct(
    ("id", LONG), ("name", STR), ("street_address", STR), ("city", STR), ("state", STR),
    ("zip", STR), ("email", STR), ("website", STR), ("phone", STR),
)
GUEST = _struct(
    ("id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR), ("phone", STR),
    ("address", STR), ("city", STR), ("state", STR), ("zip", STR),
)
STAY_EVENT = _struct(
    ("id", LONG), ("customer_id", LONG), ("event_code", STR), ("property_id", LONG),
    ("event_date", DATE),
)
FOLIO = _struct(
    ("id", LONG), ("transaction_date", TS), ("customer_id", LONG), ("hotel_id", LONG),
    ("amount", MONEY), ("payment_method", STR), ("payment_card_stub", STR),
)
FOLIO_LINE = _struct(
    ("id", LONG), ("transaction_id", LONG), ("description", STR), ("amount_per", MONEY),
    ("quantity", INT),
)
STAFF = _struct(
    ("id", LONG), ("first_name", STR), ("last_name", STR), ("address", STR), ("city", STR),
    ("state", STR), ("zip", STR), ("email", STR), ("phone", STR), ("job_title", STR),
    ("base_salary", LONG), ("ssn", STR), ("property_id", LONG), ("employment_type", STR),
)
PAYCHECK = _struct(
    ("id", LONG), ("employee_id", LONG), ("property_id", LONG), ("pay_period_start", DATE),
    ("pay_period_end", DATE), ("pay_date", DATE), ("hours_regular", MONEY),
    ("hours_overtime", MONEY), ("gross_pay", LONG), ("federal_tax", LONG), ("state_tax", LONG),
    ("social_security", LONG), ("medicare", LONG), ("net_pay", LONG),
)
HOTEL_AMENITY = _struct(
    ("id", LONG), ("property_id", LONG), ("amenity_id", LONG), ("key", STR),
    ("display_name", STR), ("group_key", STR), ("group_display_name", STR),
)
GIFT_SHOP = _struct(
    ("id", LONG), ("name", STR), ("city", STR), ("state", STR), ("zip", STR),
    ("located_at", LONG), ("date_opened", TS),
)
GIFT_PRODUCT = _struct(("id", LONG), ("name", STR), ("price", DOUBLE), ("category", STR))
PAYMENT = _struct(("method", STR), ("status", STR))
LINE_ITEM = _struct(("description", STR), ("amount_per", DOUBLE), ("quantity", INT))
GIFT_ORDER = _struct(
    ("id", LONG), ("store_id", LONG), ("timestamp", TS), ("total", DOUBLE), ("payment", PAYMENT),
    ("line_items", T.ArrayType(LINE_ITEM, True)),
)
SHOPPER = _struct(
    ("id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR), ("state", STR),
    ("signup_ts", TS),
)

ROOM_TYPE = _struct(("id", LONG), ("code", STR), ("description", STR))
PROPERTY_ROOMS = _struct(
    ("id", LONG), ("property_id", LONG), ("room_type_id", LONG), ("count", INT), ("price", MONEY),
    ("resort_fee", MONEY),
)

# What arrived when: each row names one received bill, stay event, paycheck or gift order.
ARRIVAL = _struct(
    ("id", LONG), ("arrived_at", TS), ("folio_id", LONG), ("stay_event_id", LONG), ("paycheck_id", LONG),
    ("gift_order_id", LONG),
)

# The relational hotel-system extracts, in load order.
RELATIONAL_TABLES = (
    "hotel", "guest", "stay_event", "folio", "folio_line", "staff", "paycheck", "hotel_amenity",
)
# The gift-shop document exports.
DOCUMENT_TABLES = ("gift_shop", "gift_product", "gift_order", "shopper")
SOURCE_TABLES = RELATIONAL_TABLES + DOCUMENT_TABLES
# The room inventory, which no load moves.
INVENTORY_TABLES = ("room_type", "property_rooms")

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "hotel": HOTEL,
    "guest": GUEST,
    "stay_event": STAY_EVENT,
    "folio": FOLIO,
    "folio_line": FOLIO_LINE,
    "staff": STAFF,
    "paycheck": PAYCHECK,
    "hotel_amenity": HOTEL_AMENITY,
    "gift_shop": GIFT_SHOP,
    "gift_product": GIFT_PRODUCT,
    "gift_order": GIFT_ORDER,
    "shopper": SHOPPER,
    "room_type": ROOM_TYPE,
    "property_rooms": PROPERTY_ROOMS,
    "arrival": ARRIVAL,
}

# Column holding each table's activity date, used by profiling and by the
# incremental marks.
EVENT_COLUMNS = {
    "stay_event": "event_date",
    "folio": "transaction_date",
    "paycheck": "pay_date",
    "gift_order": "timestamp",
}
