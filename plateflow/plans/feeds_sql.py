"""DuckDB fragments that state the cleaned feeds, shared by the reference statements.

They spell out in SQL the same rules as ``plateflow.functions.text``.
"""

from __future__ import annotations

from plateflow.functions.text import DECIMAL_NUMBER, PICKUP_FORMAT


def missing(c: str) -> str:
    """SQL predicate: text is NULL, blank after trimming, or 'null' in any case."""
    return f"({c} IS NULL OR trim({c}) = '' OR lower(trim({c})) = 'null')"


def _stripped(c: str, unit: str) -> str:
    return (f"CASE WHEN NOT {missing(c)} THEN "
            f"regexp_replace(replace({c}, ' ', ''), '{unit}', '') END")


def _whole(text: str) -> str:
    return (f"CASE WHEN regexp_matches({text}, '{DECIMAL_NUMBER}') "
            f"THEN ROUND(CAST({text} AS DECIMAL(38,18)), 0) END")


def id_list(c: str) -> str:
    """SQL list of the distinct integer ids in a comma-separated text."""
    return (f"list_distinct(list_transform(list_filter(list_transform(string_split(coalesce({c}, ''),"
            f" ','), lambda x: trim(x)), lambda x: regexp_matches(x, '^[0-9]+$')), lambda x: CAST(x AS BIGINT)))")


DISTANCE_TEXT = _stripped("distance", "(?i)km$")
DURATION_TEXT = _stripped("duration", "(?i)(minutes|minute|mins|min)$")
PICKUP = (f"CASE WHEN NOT {missing('pickup_time')} AND "
          f"regexp_matches(trim(pickup_time), '{PICKUP_FORMAT}') "
          f"THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END")
DISTANCE = f"TRY_CAST({_whole(DISTANCE_TEXT)} AS DECIMAL(10,0))"
DISTANCE_EXACT = (f"CASE WHEN regexp_matches({DISTANCE_TEXT}, '{DECIMAL_NUMBER}') "
                  f"THEN CAST({DISTANCE_TEXT} AS DECIMAL(38,18)) END")
DURATION = f"TRY_CAST({_whole(DURATION_TEXT)} AS INTEGER)"
CANCELLATION = f"CASE WHEN {missing('cancellation')} THEN '' ELSE cancellation END"

CLEAN_LINES = f"""SELECT order_id, customer_id, pizza_id,
  CASE WHEN {missing('exclusions')} THEN '' ELSE exclusions END AS exclusions,
  CASE WHEN {missing('extras')} THEN '' ELSE extras END AS extras,
  order_time FROM order_lines"""

DISTINCT_TRIPS = ("SELECT DISTINCT order_id, courier_id, pickup_time, distance, duration, "
                  "cancellation FROM courier_trips")

CLEAN_TRIPS = f"""SELECT order_id, courier_id, {PICKUP} AS pickup_time, {DISTANCE} AS distance,
  {DURATION} AS duration, {CANCELLATION} AS cancellation FROM ({DISTINCT_TRIPS})"""

CLEAN_TRIPS_EXACT = f"""SELECT order_id, courier_id, {PICKUP} AS pickup_time,
  {DISTANCE} AS distance, {DURATION} AS duration, {CANCELLATION} AS cancellation,
  {DISTANCE_EXACT} AS distance_km FROM ({DISTINCT_TRIPS})"""

DELIVERED = f"""SELECT l.order_id, l.customer_id, l.pizza_id, l.exclusions, l.extras, l.order_time,
  t.courier_id, t.pickup_time, t.distance, t.duration, t.cancellation
  FROM ({CLEAN_LINES}) l JOIN ({CLEAN_TRIPS}) t ON l.order_id = t.order_id
  WHERE t.pickup_time IS NOT NULL"""

PICKED_RAW = (f"SELECT * FROM ({DISTINCT_TRIPS}) "
              f"WHERE pickup_time IS NOT NULL AND lower(pickup_time) <> 'null'")

ORDER_FACTS = ("SELECT order_id, MIN(order_time) AS first_time, COUNT(pizza_id) AS pizzas, "
               "COUNT(*) AS line_count FROM order_lines GROUP BY order_id")

TRIP_FACTS = f"""SELECT order_id, BOOL_OR(pickup_time IS NOT NULL) AS delivered,
  BOOL_OR(cancellation <> '') AS cancelled, SUM(duration) AS duration_total,
  COUNT(duration) AS duration_count FROM ({CLEAN_TRIPS}) GROUP BY order_id"""

MINUTES = "date_sub('minute', {start}, {end})"
