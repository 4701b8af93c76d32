"""Stays built from front-desk events, what they brought in, guest retention, and a forecast of check-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import key_to_date
from innkeep.functions.money import as_total, ratio, total
from innkeep.operators.partitions import spread
from innkeep.plans.facts import CHECKIN_CODE, FACT_CHECKIN_SQL

CHECKOUT_CODE = "checkout"


def guest_stays(stay_event: DataFrame, hotel: DataFrame, guest: DataFrame) -> DataFrame:
    """Pair each check-in with its checkout; one row per stay, or per event left without a partner.

    Within a guest and hotel a checkout closes the latest check-in still open that is dated before
    it. So events pair like brackets: with the number of open stays as height, a checkout belongs
    to the check-in before it at the same height. Heights come from counts per day, so that no
    task has to walk through all events of a busy guest such as the house account.
    """
    stay = ["customer_id", "property_id"]
    events = (stay_event.where(F.col("event_code").isin(CHECKIN_CODE, CHECKOUT_CODE))
              .select("id", *stay, (F.col("event_code") == CHECKIN_CODE).alias("arrives"), "event_date")
              .distinct()
              .join(hotel.select(F.col("id").alias("property_id")), "property_id", "left_semi")
              .join(guest.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"))
    events = spread(events, *stay, "event_date")
    daily = events.groupBy(*stay, "event_date").agg(
        F.count_if("arrives").alias("arrivals"), F.count_if(~F.col("arrives")).alias("departures"))
    until = Window.partitionBy(*stay).orderBy("event_date")
    # The day's checkouts come first, as none of them can close a check-in of the same day.
    lowest = daily.select(*stay, "event_date", (
        F.sum(F.col("arrivals") - F.col("departures")).over(until) - F.col("arrivals")).alias("lowest"),
        "departures")
    nth = F.row_number().over(Window.partitionBy(*stay, "event_date", "arrives").orderBy("id"))
    height = F.when(F.col("arrives"), F.col("lowest") + F.col("nth")).otherwise(
        F.col("lowest") + F.col("departures") - F.col("nth") + 1)
    placed = spread(events.withColumn("nth", nth).join(lowest, [*stay, "event_date"])
                    .withColumn("height", height), *stay, "height")
    # At one height check-ins and checkouts take turns, at most one of each a day.
    turns = Window.partitionBy(*stay, "height").orderBy("event_date", "arrives")
    paired = placed.withColumn("turn", F.count_if("arrives").over(turns)).groupBy(*stay, "height", "turn").agg(
        *(F.max(F.when(F.col("arrives") == arrives, F.col(column))).alias(name)
          for column, arrives, name in (("id", True, "checkin_id"), ("id", False, "checkout_id"),
                                        ("event_date", True, "checkin_date"),
                                        ("event_date", False, "checkout_date"))))
    return paired.select("checkin_id", "checkout_id", *stay, "checkin_date", "checkout_date",
                         F.date_diff("checkout_date", "checkin_date").alias("nights"))


def stay_revenue(stays: DataFrame, fact_revenue: DataFrame) -> DataFrame:
    """Bills and revenue of every finished stay, and one more row for bills outside of all stays.

    A bill belongs to a stay of its guest and hotel that covers its day, both ends included; to the
    one that began last if there are several. Stays are spread over their days and each day keeps
    its latest stay, so that bills find theirs by equality. Matching by date range would pair all
    bills of the house account at a large hotel with all of its stays.
    """
    guest_day = ["customer_id", "property_id", "day"]
    finished = stays.where("checkin_id IS NOT NULL AND checkout_id IS NOT NULL").select(
        "checkin_id", "customer_id", "property_id", "checkin_date", "checkout_date", "nights")
    covering = (finished.withColumn("day", F.explode(F.sequence("checkin_date", "checkout_date")))
                .groupBy(*guest_day).agg(F.max(F.struct("checkin_date", "checkin_id")).alias("stay")))
    bills = fact_revenue.groupBy(
        "transaction_id", "customer_id", "property_id", key_to_date("date_key").alias("day")).agg(
        total("line_total").alias("revenue"))
    billed = (spread(bills, *guest_day).join(covering, guest_day, "left")
              .groupBy(F.col("stay.checkin_id").alias("checkin_id")).agg(
                  F.count_distinct("transaction_id").alias("bills"), total("revenue").alias("revenue")))
    return finished.join(billed, "checkin_id", "full").select(
        "checkin_id", "customer_id", "property_id", "checkin_date", "nights",
        F.coalesce("bills", F.lit(0)).alias("bills"), as_total("revenue").alias("revenue"),
        ratio(as_total("revenue"), "nights").alias("revenue_per_night"))


def guest_retention(wh) -> DataFrame:
    """Share of guests who check in again in each month after the month of their first check-in.

    Guests are reduced to the set of their months in one shuffle; everything after that is as
    small as the number of months.
    """
    month = (F.floor(F.col("date_key") / 10000) * 12 + F.floor(F.col("date_key") / 100) % 100 - 1).cast("int")
    guests = wh.fact_checkin.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = (guests.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("guests")))
    cohorts = active.groupBy("first").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "guests"))).alias("by_month"),
        F.max("month").alias("last"))
    # One row per cohort month, so a window over all of them is small.
    spans = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    size = F.col("by_month")[F.col("first")]
    rows = spans.select("first", size.alias("cohort_size"), "by_month",
                        F.explode(F.sequence("first", "last")).alias("month"))
    active_guests = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0).cast("long"))
    return rows.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_since"), "cohort_size",
        active_guests.alias("active_guests"),
        (active_guests / F.col("cohort_size")).alias("retention")).orderBy("cohort", "months_since")


GUEST_RETENTION_SQL = "WITH f AS (" + FACT_CHECKIN_SQL + """),
m AS (SELECT DISTINCT customer_id, date_key // 10000 * 12 + date_key // 100 % 100 - 1 AS month FROM f),
g AS (SELECT customer_id, MIN(month) AS first FROM m GROUP BY 1),
c AS (SELECT first, COUNT(*) AS cohort_size FROM g GROUP BY 1),
s AS (SELECT first, cohort_size, unnest(generate_series(first, (SELECT MAX(month) FROM m))) AS month FROM c),
a AS (SELECT first, month, COUNT(*) AS n FROM m JOIN g USING (customer_id) GROUP BY 1, 2)
SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort, CAST(month - first AS INT) AS months_since,
       cohort_size, COALESCE(n, 0) AS active_guests, COALESCE(n, 0) / cohort_size AS retention
FROM s LEFT JOIN a USING (first, month)
"""


def checkin_forecast(wh, horizon: int = 28, cutoff: dt.date | None = None) -> DataFrame:
    """Expected check-ins per hotel for each of the ``horizon`` days after ``cutoff``.

    A hotel's daily mean up to the cutoff, times how busy that day of the week is in the whole
    chain. Without a cutoff the last ``horizon`` days on record are forecast, so that ``actual``
    shows how well it did. Only check-ins up to the cutoff are learnt from.
    """
    daily = wh.fact_checkin.groupBy("property_id", key_to_date("date_key").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    end = F.lit(cutoff) if cutoff else F.date_sub(daily.agg(F.max("day")).scalar(), horizon)
    dated = daily.withColumn("cutoff", end)
    known = dated.where("day <= cutoff")
    weekday = F.weekday("day")
    hotels = known.groupBy("property_id", "cutoff").agg(
        F.sum("n").alias("n"), F.min("day").alias("first"), *(
            F.sum(F.when(weekday == d, F.col("n")).otherwise(0)).alias(f"on_{d}") for d in range(7)))
    # One row per hotel, so a window over all of them is small.
    chain = Window.partitionBy()
    days = F.sequence(F.min("first").over(chain), F.col("cutoff"))
    totals = hotels.select(
        "property_id", "cutoff", "n", days.alias("days"), F.sum("n").over(chain).alias("all"),
        F.array(*(F.sum(f"on_{d}").over(chain) for d in range(7))).alias("by_weekday"))
    ahead = F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", horizon))
    rows = totals.select("*", F.explode(ahead).alias("day"))
    alike = F.size(F.filter("days", lambda d: F.weekday(d) == F.weekday(F.col("day"))))
    mean = F.col("n") / F.size("days")
    busy = F.col("by_weekday")[weekday] / alike / (F.col("all") / F.size("days"))
    forecast = rows.select("property_id", "day", F.when(alike > 0, mean * busy).otherwise(mean).alias("forecast"))
    actual = dated.where("day > cutoff").select("property_id", "day", F.col("n").alias("actual"))
    return (forecast.join(actual, ["property_id", "day"], "left")
            .select("property_id", "day", "forecast", F.coalesce("actual", F.lit(0).cast("long")).alias("actual"))
            .orderBy("property_id", "day"))
