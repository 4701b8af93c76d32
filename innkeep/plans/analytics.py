"""Questions the warehouse can answer beyond the fixed reports.

Daily guests in house and occupancy, the link between hotel and gift-shop
revenue, gift category mix by property traffic, revenue per room night by
amenity, and fuzzy matching of shoppers to guests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.money import ratio, total
from innkeep.functions.text import blank, normalise
from innkeep.operators.keys import dense_row_numbers
from innkeep.plans.open_data import open_properties
from innkeep.plans.source_reports import ROOM_NIGHT_PREFIX
from innkeep.plans.warehouse_reports import WAREHOUSE_FACTS_SQL

# Event codes of the stay lifecycle, compared exactly.
STAY_CODES = ("checkin", "checkout")


def daily_in_house(stay_event: DataFrame, hotel: DataFrame) -> DataFrame:
    """Guests in house per hotel and day, from its first to its last event date.

    Events are counted per (hotel, day) first; the running balance is a
    window per hotel over those daily rows, so a window partition holds one
    row per day of one hotel, however busy the hotel is.
    """
    events = (stay_event.where(F.col("event_code").isin(*STAY_CODES))
              .select("id", "property_id", "event_code", "event_date")
              .distinct()
              .join(hotel.select(F.col("id").alias("property_id")), "property_id", "left_semi"))
    daily = (events.groupBy("property_id", F.col("event_date").alias("day"))
             .agg(F.count(F.when(F.col("event_code") == "checkin", 1)).alias("checkins"),
                  F.count(F.when(F.col("event_code") == "checkout", 1)).alias("checkouts")))
    spans = (daily.groupBy("property_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
             .select("property_id", F.explode(F.sequence("lo", "hi")).alias("day")))
    filled = (spans.join(daily, ["property_id", "day"], "left")
              .select("property_id", "day", F.coalesce("checkins", F.lit(0)).alias("checkins"),
                      F.coalesce("checkouts", F.lit(0)).alias("checkouts")))
    running = Window.partitionBy("property_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (filled.withColumn("in_house", F.sum(F.col("checkins") - F.col("checkouts")).over(running))
            .select("property_id", "day", F.col("checkins").cast("long"), F.col("checkouts").cast("long"),
                    F.col("in_house").cast("long"))
            .orderBy("property_id", "day"))


DAILY_IN_HOUSE_SQL = """
WITH e AS (SELECT DISTINCT id, property_id, event_code, event_date FROM stay_event
           WHERE event_code IN ('checkin', 'checkout') AND property_id IN (SELECT id FROM hotel)),
d AS (SELECT property_id, event_date AS day,
             COUNT(*) FILTER (WHERE event_code = 'checkin') AS checkins,
             COUNT(*) FILTER (WHERE event_code = 'checkout') AS checkouts
      FROM e GROUP BY 1, 2),
s AS (SELECT property_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM d GROUP BY 1),
f AS (SELECT s.property_id, s.day, COALESCE(d.checkins, 0) AS checkins, COALESCE(d.checkouts, 0) AS checkouts
      FROM s LEFT JOIN d USING (property_id, day))
SELECT property_id, day, CAST(checkins AS BIGINT) AS checkins, CAST(checkouts AS BIGINT) AS checkouts,
       CAST(SUM(checkins - checkouts) OVER (PARTITION BY property_id ORDER BY day
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS in_house
FROM f
"""


def daily_occupancy(stay_event: DataFrame, hotel: DataFrame, capacity: DataFrame | None = None) -> DataFrame:
    """Share of rooms occupied per hotel and day.

    ``capacity`` gives rooms per property (``property_id, rooms``). Without a
    room inventory, each hotel's highest observed in-house count stands in
    for its capacity, and ``capacity_basis`` says so.
    """
    in_house = daily_in_house(stay_event, hotel)
    if capacity is None:
        cap = in_house.groupBy("property_id").agg(F.max("in_house").alias("rooms"))
        basis = F.lit("peak_in_house")
    else:
        cap = capacity.select("property_id", F.col("rooms").cast("long"))
        basis = F.lit("room_inventory")
    return (in_house.join(cap, "property_id", "left")
            .select("property_id", "day", "in_house", F.col("rooms").alias("capacity"),
                    ratio("in_house", "rooms").alias("occupancy"), basis.alias("capacity_basis"))
            .orderBy("property_id", "day"))


def hotel_gift_revenue_correlation(wh) -> DataFrame:
    """Pearson correlation of monthly hotel and gift revenue over (shop property, month) pairs."""
    props = open_properties(wh).select("property_id")

    def monthly(fact: DataFrame, name: str) -> DataFrame:
        return (fact.join(props, "property_id", "left_semi")
                .groupBy("property_id", (F.floor(F.col("date_key") / 100)).alias("ym"))
                .agg(F.sum("line_total").alias(name)))

    pairs = (monthly(wh.fact_revenue, "x").join(monthly(wh.fact_gift_shop_sales, "y"),
                                                ["property_id", "ym"], "full")
             .select(F.coalesce(F.col("x"), F.lit(0)).cast("double").alias("x"),
                     F.coalesce(F.col("y"), F.lit(0)).cast("double").alias("y")))
    stats = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.covar_pop("x", "y").alias("cov"),
                      F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"))
    r = F.when((F.col("pairs") < 2) | (F.col("sx") == 0) | (F.col("sy") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("cov") / (F.col("sx") * F.col("sy")))
    return stats.select(F.col("pairs").cast("long"), r.alias("pearson_r"))


def traffic_tiers(traffic: DataFrame, tiers: int = 4) -> DataFrame:
    """Cut properties ranked by check-ins (``n`` descending, id ascending) into ``tiers`` groups.

    Sizes are as equal as possible, earlier tiers one larger when uneven.
    Ranks come from the parallel dense numbering, so no window gathers the
    properties into one task.
    """
    total = traffic.count()
    base, extra = divmod(total, tiers)
    ranked = dense_row_numbers(traffic.withColumn("_neg_n", -F.col("n")), ["_neg_n", "property_id"], "_rank")
    big = extra * (base + 1)
    r = F.col("_rank")
    tier = (F.when(r <= big, F.floor((r - 1) / (base + 1)) + 1)
            .otherwise(F.floor((r - big - 1) / F.lit(max(base, 1))) + extra + 1))
    return ranked.select("property_id", tier.cast("int").alias("tier"))


def category_mix_by_traffic(wh) -> DataFrame:
    """Gift category revenue share per traffic tier of the properties that host a shop."""
    props = open_properties(wh).select("property_id")
    traffic = (props.join(wh.fact_checkin.groupBy("property_id").agg(F.count(F.lit(1)).alias("n")),
                          "property_id", "left")
               .select("property_id", F.coalesce("n", F.lit(0)).alias("n")))
    tiers = traffic_tiers(traffic)
    cats = wh.gift_products().select("product_id", F.coalesce("category", F.lit("Uncategorized"))
                                     .alias("category"))
    sales = (wh.fact_gift_shop_sales.groupBy("property_id", "product_id").agg(F.sum("line_total").alias("v"))
             .join(tiers.select("property_id", "tier"), "property_id")
             .join(cats, "product_id")
             .groupBy("tier", "category").agg(total("v").alias("revenue")))
    per_tier = Window.partitionBy("tier")
    return (sales.withColumn("_tier_total", F.sum("revenue").over(per_tier))
            .select("tier", "category", "revenue", ratio("revenue", "_tier_total").alias("share"))
            .orderBy("tier", F.col("revenue").desc(), "category"))


def revenue_per_room_by_amenity(wh) -> DataFrame:
    """Hotel revenue per room night sold, for properties offering each amenity.

    Room nights are the quantities of room-night bill lines; without a room
    inventory they stand in for rooms available.
    """
    rev = wh.fact_revenue.groupBy("property_id").agg(F.sum("line_total").alias("revenue"),
                                                     F.sum(F.when(F.col("description").startswith(
                                                         ROOM_NIGHT_PREFIX), F.col("quantity"))
                                                     ).alias("room_nights"))
    offered = wh.fact_property_amenity.select("property_id", "amenity_id")
    names = wh.dim_amenity.select("amenity_id", "amenity_name")
    per_amenity = (offered.join(rev, "property_id", "left")
                   .groupBy("amenity_id")
                   .agg(F.countDistinct("property_id").alias("properties"),
                        total("revenue").alias("revenue"),
                        F.coalesce(F.sum("room_nights"), F.lit(0)).cast("long").alias("room_nights")))
    return (per_amenity.join(names, "amenity_id", "left")
            .select("amenity_id", "amenity_name", "properties", "revenue", "room_nights",
                    ratio("revenue", "room_nights").alias("revenue_per_room_night"))
            .orderBy(F.col("revenue_per_room_night").desc_nulls_last(), "amenity_id"))


def fuzzy_customer_match(guest: DataFrame, shopper: DataFrame, max_distance: int = 1) -> DataFrame:
    """Link shopper name triples to guest triples within one edit, beyond exact matches.

    People reduce to distinct normalised (first, last, state) triples. The
    name ``first last`` of each triple expands to itself plus every variant
    with one character deleted; a guest and a shopper sharing a variant and
    a state are candidates, and the Levenshtein distance confirms them. Any
    two names within one edit share a variant, so no pair is missed, and
    only near-identical names ever meet: there is no all-pairs comparison
    inside a state.
    """
    if max_distance not in (0, 1):
        raise ValueError("names further apart than one edit share no variant; use 0 or 1")

    def people(df: DataFrame, who: str) -> DataFrame:
        return (df.select(normalise("first_name").alias("first_name"), normalise("last_name").alias("last_name"),
                          normalise("state").alias("state"))
                .groupBy("first_name", "last_name", "state").agg(F.count(F.lit(1)).alias(f"{who}_count"))
                .withColumn("name", F.concat_ws(" ", "first_name", "last_name")))

    shoppers = shopper.where(~(blank("first_name") | blank("last_name") | blank("state")))
    g = people(guest, "guest")
    s = people(shoppers, "shopper")

    def variants(df: DataFrame) -> DataFrame:
        n = F.length("name")
        dels = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                           lambda i: F.concat(F.col("name").substr(F.lit(1), i - 1),
                                              F.col("name").substr(i + 1, n)))
        return df.select("*", F.explode(F.array_distinct(F.concat(F.array("name"), dels))).alias("variant"))

    gv = variants(g).select("state", "variant", F.col("first_name").alias("guest_first_name"),
                            F.col("last_name").alias("guest_last_name"), F.col("name").alias("guest_name"),
                            "guest_count")
    sv = variants(s).select("state", "variant", F.col("first_name").alias("shopper_first_name"),
                            F.col("last_name").alias("shopper_last_name"), F.col("name").alias("shopper_name"),
                            "shopper_count")
    pairs = (gv.join(sv, ["state", "variant"])
             .drop("variant")
             .dropDuplicates(["state", "guest_first_name", "guest_last_name", "shopper_first_name",
                              "shopper_last_name"])
             .withColumn("distance", F.levenshtein("guest_name", "shopper_name"))
             .where(F.col("distance") <= max_distance))
    return (pairs.select("state", "guest_first_name", "guest_last_name", "shopper_first_name",
                         "shopper_last_name", F.col("distance").cast("int"),
                         F.when(F.col("distance") == 0, "exact").otherwise("fuzzy").alias("match_type"),
                         F.col("guest_count").cast("long"), F.col("shopper_count").cast("long"))
            .orderBy("state", "guest_last_name", "guest_first_name", "shopper_last_name", "shopper_first_name"))



_FACTS = WAREHOUSE_FACTS_SQL
_OPEN_PROPERTIES = "(SELECT id FROM hotel WHERE id IN (SELECT located_at FROM gift_shop))"

HOTEL_GIFT_REVENUE_CORRELATION_SQL = "WITH " + _FACTS + """,
x AS (SELECT property_id, date_key // 100 AS ym, SUM(line_total) AS v FROM fact_revenue
      WHERE property_id IN """ + _OPEN_PROPERTIES + """ GROUP BY 1, 2),
y AS (SELECT property_id, date_key // 100 AS ym, SUM(line_total) AS v FROM fact_gift_shop_sales
      WHERE property_id IN """ + _OPEN_PROPERTIES + """ GROUP BY 1, 2),
p AS (SELECT CAST(COALESCE(x.v, 0) AS DOUBLE) AS x, CAST(COALESCE(y.v, 0) AS DOUBLE) AS y
      FROM x FULL JOIN y ON x.property_id = y.property_id AND x.ym = y.ym)
SELECT CAST(COUNT(*) AS BIGINT) AS pairs,
       CASE WHEN COUNT(*) < 2 OR stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL
            ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS pearson_r
FROM p
"""

CATEGORY_MIX_BY_TRAFFIC_SQL = "WITH " + _FACTS + """,
traffic AS (
  SELECT h.id AS property_id, (SELECT COUNT(*) FROM fact_checkin c WHERE c.property_id = h.id) AS n
  FROM hotel h WHERE h.id IN """ + _OPEN_PROPERTIES + """
),
tiers AS (SELECT property_id, CAST(ntile(4) OVER (ORDER BY n DESC, property_id) AS INTEGER) AS tier
          FROM traffic),
s AS (
  SELECT t.tier, COALESCE(p.category, 'Uncategorized') AS category,
         CAST(SUM(g.line_total) AS DECIMAL(38,2)) AS revenue
  FROM fact_gift_shop_sales g JOIN tiers t ON t.property_id = g.property_id
  JOIN gift_product p ON p.id = g.product_id
  GROUP BY 1, 2
)
SELECT tier, category, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY tier) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY tier) AS DOUBLE) END AS share
FROM s
"""

REVENUE_PER_ROOM_BY_AMENITY_SQL = "WITH " + _FACTS + """,
r AS (SELECT property_id, SUM(line_total) AS revenue,
             SUM(CASE WHEN starts_with(description, 'Room Night - ') THEN quantity END) AS nights
      FROM fact_revenue GROUP BY 1),
a AS (SELECT amenity_id, min(display_name) AS amenity_name FROM hotel_amenity GROUP BY 1),
j AS (
  SELECT b.amenity_id, CAST(COUNT(DISTINCT b.property_id) AS BIGINT) AS properties,
         CAST(COALESCE(SUM(r.revenue), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(COALESCE(SUM(r.nights), 0) AS BIGINT) AS room_nights
  FROM fact_property_amenity b LEFT JOIN r ON r.property_id = b.property_id
  GROUP BY 1
)
SELECT j.amenity_id, a.amenity_name, properties, revenue, room_nights,
       CASE WHEN room_nights = 0 THEN NULL ELSE CAST(revenue AS DOUBLE) / room_nights END
         AS revenue_per_room_night
FROM j LEFT JOIN a ON a.amenity_id = j.amenity_id
"""

DAILY_OCCUPANCY_SQL = "WITH h AS (" + DAILY_IN_HOUSE_SQL + """),
cap AS (SELECT property_id, max(in_house) AS rooms FROM h GROUP BY 1)
SELECT h.property_id, h.day, h.in_house, CAST(cap.rooms AS BIGINT) AS capacity,
       CASE WHEN cap.rooms = 0 THEN NULL ELSE CAST(h.in_house AS DOUBLE) / cap.rooms END AS occupancy,
       'peak_in_house' AS capacity_basis
FROM h JOIN cap USING (property_id)
"""

# All pairs of distinct normalised triples in one state, compared by edit
# distance: the brute-force statement of the variant join above.
FUZZY_CUSTOMER_MATCH_SQL = r"""
WITH g AS (
  SELECT lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS f,
         lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS l,
         lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS s, COUNT(*) AS n
  FROM guest GROUP BY 1, 2, 3
),
sh AS (
  SELECT * FROM (
    SELECT lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS f,
           lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS l,
           lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS s, COUNT(*) AS n
    FROM shopper WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND state IS NOT NULL
    GROUP BY 1, 2, 3)
  WHERE f <> '' AND l <> '' AND s <> ''
),
p AS (
  SELECT g.s AS state, g.f AS guest_first_name, g.l AS guest_last_name, sh.f AS shopper_first_name,
         sh.l AS shopper_last_name, levenshtein(g.f || ' ' || g.l, sh.f || ' ' || sh.l) AS distance,
         g.n AS guest_count, sh.n AS shopper_count
  FROM g JOIN sh ON g.s = sh.s
)
SELECT state, guest_first_name, guest_last_name, shopper_first_name, shopper_last_name,
       CAST(distance AS INTEGER) AS distance,
       CASE WHEN distance = 0 THEN 'exact' ELSE 'fuzzy' END AS match_type,
       CAST(guest_count AS BIGINT) AS guest_count, CAST(shopper_count AS BIGINT) AS shopper_count
FROM p WHERE distance <= 1
"""
