"""Streaming jobs: the feeds are read as streams of arriving files.

Each job keeps its progress (and any state) in a checkpoint under the shared
folder, so it resumes after a stop without losing or repeating a row.  By
default a job processes everything available and returns (Spark's
``availableNow`` trigger), which is how a scheduler runs it; pass
``trigger={"processingTime": "1 minute"}`` and ``wait=False`` to keep it
running.  The returned DataFrame reads the job's current result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.calendar import hour_start, whole_minutes
from plateflow.operators.delivery import (LINE_COLUMNS, TRIP_COLUMNS, clean_lines,
                                          clean_trip_columns, parse_failures)
from plateflow.operators.loyalty import base_points
from plateflow.operators.sessions import sessionize
from plateflow.session import source_tag, work_path
from plateflow.plans import feeds_sql as q
from plateflow.sources import Sources, stream_source
from plateflow.sources.catalog import path_exists, register
from plateflow.streaming.changelog import latest, write_batch_once

AVAILABLE_NOW = {"availableNow": True}
STREAM_NAMESPACE = "delivery_stream"


def _base(spark: SparkSession, job: str, source_dir: str) -> str:
    return work_path(spark, "streams", f"{job}-{source_tag(source_dir)}")


def _run(writer, trigger: dict | None, wait: bool) -> None:
    query = writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    if wait:
        query.awaitTermination()


def _file_sink(df: DataFrame, base: str, name: str, trigger, wait) -> str:
    path = posixpath.join(base, name)
    _run(df.writeStream.format("parquet").outputMode("append").option("path", path)
         .option("checkpointLocation", posixpath.join(base, "checkpoint")), trigger, wait)
    return path


def _register_sink(spark: SparkSession, name: str, path: str) -> None:
    """Expose a file sink as table ``delivery_stream.<name>`` once it holds data.

    Reads of the table go through the sink's log, so they see committed
    micro-batches only.
    """
    jvm = spark.sparkContext._jvm
    log = jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "_spark_metadata"))
    if log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        register(spark, STREAM_NAMESPACE, name, path)


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The sink's rows; none before the first write.  Any failure to read is raised."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _update_changelog(agg: DataFrame, base: str, trigger, wait) -> str:
    changes = posixpath.join(base, "changes")
    _run(agg.writeStream.outputMode("update")
         .foreachBatch(lambda batch, batch_id: write_batch_once(batch, changes, batch_id))
         .option("checkpointLocation", posixpath.join(base, "checkpoint")), trigger, wait)
    return changes


LINES_SCHEMA = ("order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
                "extras string, order_time timestamp_ntz")
TRIPS_SCHEMA = ("order_id bigint, courier_id bigint, pickup_time timestamp_ntz, "
                "distance decimal(10,0), duration int, cancellation string")


def stream_clean_order_lines(spark: SparkSession, source_dir: str, trigger: dict | None = None,
                             wait: bool = True) -> DataFrame:
    """Clean arriving order lines and append them to the streamed lines table.

    The file sink records each committed micro-batch in its log, so the table
    holds every input row exactly once, repeats included, whatever the batch
    boundaries and restarts.
    """
    base = _base(spark, "lines", source_dir)
    lines = clean_lines(stream_source(spark, source_dir, "order_lines"))
    path = _file_sink(lines, base, "lines", trigger, wait)
    _register_sink(spark, "lines", path)
    return _read_sink(spark, path, LINES_SCHEMA).select(*LINE_COLUMNS)


def _trip_log(spark: SparkSession, source_dir: str, trigger, wait) -> DataFrame:
    """Distinct arriving trips, each stored once with cleaned values, raw text and failures."""
    base = _base(spark, "trips", source_dir)
    raw = stream_source(spark, source_dir, "courier_trips").dropDuplicates(TRIP_COLUMNS)
    rows = raw.select(*clean_trip_columns(),
                      F.struct(*[F.col(c) for c in TRIP_COLUMNS]).alias("raw"),
                      parse_failures().alias("failed"))
    path = _file_sink(rows, base, "log", trigger, wait)
    _register_sink(spark, "trip_log", path)
    return _read_sink(spark, path, f"{TRIPS_SCHEMA}, raw struct<order_id: bigint, "
                      "courier_id: bigint, pickup_time: string, distance: string, "
                      "duration: string, cancellation: string>, failed array<string>")


def stream_clean_courier_trips(spark: SparkSession, source_dir: str,
                               trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Clean arriving courier trips, dropping rows identical to any earlier one.

    Deduplication state (one entry per distinct raw row) lives in the
    checkpoint, so a resend is dropped however late it comes.  Each distinct
    row is stored once with its cleaned values, its raw text and the fields
    that failed to parse; ``trips`` and ``trips_quarantine`` are views of it.
    """
    log = _trip_log(spark, source_dir, trigger, wait)
    log.where(F.size("failed") > 0).select("raw.*", "failed") \
        .createOrReplaceTempView("stream_trips_quarantine")
    trips = log.select(*TRIP_COLUMNS)
    trips.createOrReplaceTempView("stream_trips")
    return trips


def stream_hourly_item_volume(spark: SparkSession, source_dir: str,
                              trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Distinct orders and pizzas per clock hour of order time, late lines included.

    The first line of each (hour, order) seen adds one order and every line
    adds its pizza; both feed one running aggregation keyed by the hour.  The
    (hour, order) pairs seen are deduplication state, so the order count is
    exact however late a line arrives.  There is no watermark: late data is
    always counted, and the state holds one entry per order.
    """
    base = _base(spark, "hourly_volume", source_dir)
    lines = stream_source(spark, source_dir, "order_lines").withColumn(
        "window_start", hour_start("order_time"))
    first_seen = lines.dropDuplicates(["window_start", "order_id"]).select(
        "window_start", F.lit(1).alias("_order"), F.lit(0).alias("_pizza"))
    pizzas = lines.select("window_start", F.lit(0).alias("_order"),
                          F.when(F.col("pizza_id").isNotNull(), 1).otherwise(0).alias("_pizza"))
    agg = first_seen.unionByName(pizzas).groupBy("window_start").agg(
        F.sum("_order").cast("bigint").alias("orders"),
        F.sum("_pizza").cast("bigint").alias("item_count"))
    changes = _update_changelog(agg, base, trigger, wait)
    return latest(spark, changes, ["window_start"], ["orders", "item_count"],
                  "window_start timestamp_ntz, orders bigint, item_count bigint")


def stream_courier_live_counts(spark: SparkSession, source_dir: str,
                               trigger: dict | None = None, wait: bool = True) -> DataFrame:
    """Running trips, pickups and cancellations per courier; resent rows count once."""
    base = _base(spark, "courier_counts", source_dir)
    raw = stream_source(spark, source_dir, "courier_trips").dropDuplicates(TRIP_COLUMNS)
    trips = raw.select(*clean_trip_columns())
    agg = trips.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count("pickup_time").alias("picked_up"),
        F.count_if(F.col("cancellation") != "").alias("cancelled"))
    changes = _update_changelog(agg, base, trigger, wait)
    return latest(spark, changes, ["courier_id"], ["trips", "picked_up", "cancelled"],
                  "courier_id bigint, trips bigint, picked_up bigint, cancelled bigint")


def stream_daily_customer_points(spark: SparkSession, source_dir: str,
                                 trigger: dict | None = None, wait: bool = True,
                                 bonus_product: str = "sushi") -> DataFrame:
    """Loyalty points per customer and purchase date, updated as purchases arrive.

    The menu is a fixed table joined to the stream; a purchase arriving late
    still updates its own date's row.
    """
    base = _base(spark, "daily_points", source_dir)
    menu = Sources(spark, source_dir).menu().select("product_id", "product_name", "price")
    purchases = stream_source(spark, source_dir, "purchases").where(
        F.col("order_date").isNotNull())
    scored = purchases.join(menu, "product_id").select(
        "customer_id", "order_date",
        base_points(F.col("price"), F.col("product_name"), bonus_product).alias("_points"))
    agg = scored.groupBy("customer_id", "order_date").agg(F.sum("_points").alias("points"))
    changes = _update_changelog(agg, base, trigger, wait)
    return latest(spark, changes, ["customer_id", "order_date"], ["points"],
                  "customer_id string, order_date date, points bigint")


def stream_order_sessions(spark: SparkSession, source_dir: str, trigger: dict | None = None,
                          wait: bool = True, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each delivery customer's orders, with gaps over ``gap_seconds`` splitting them.

    Arriving lines are appended (exactly once) to a log of (customer, order,
    time).  Sessions are then cut from the log with the day-bucketed
    sessionizer, so late lines land in the right session and one very busy
    customer never sits in a single task.
    """
    base = _base(spark, "sessions", source_dir)
    lines = (stream_source(spark, source_dir, "order_lines")
             .where(F.col("customer_id").isNotNull())
             .select("customer_id", "order_id", "order_time"))
    path = _file_sink(lines, base, "orders", trigger, wait)
    log = _read_sink(spark, path, "customer_id bigint, order_id bigint, order_time timestamp_ntz")
    orders = log.groupBy("customer_id", "order_id").agg(F.min("order_time").alias("order_time"))
    return (sessionize(orders, "customer_id", "order_time", gap_seconds)
            .withColumnRenamed("items", "orders"))


def stream_late_pickups(spark: SparkSession, source_dir: str, trigger: dict | None = None,
                        wait: bool = True, limit_minutes: int = 30) -> DataFrame:
    """Orders still waiting for a pickup, or picked up more than ``limit_minutes`` after ordering.

    Both feeds run into one aggregation by order, whose state is the earliest
    order time, the earliest pickup and whether a trip was cancelled.  None of
    these depends on the order of arrival and a resent row changes nothing, so
    either feed may lag by days.  A changed order is logged again, and alerts are
    read from the latest entry of each order: a later row that disproves an
    alert withdraws it.
    """
    base = _base(spark, "late_pickups", source_dir)
    lines = stream_source(spark, source_dir, "order_lines").select(
        "order_id", F.col("order_time").alias("ordered_at"),
        F.lit(None).cast("timestamp_ntz").alias("picked_up_at"), F.lit(False).alias("cancelled"))
    trips = stream_source(spark, source_dir, "courier_trips").select(*clean_trip_columns()).select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("ordered_at"),
        F.col("pickup_time").alias("picked_up_at"), (F.col("cancellation") != "").alias("cancelled"))
    orders = lines.unionByName(trips).groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"), F.min("picked_up_at").alias("picked_up_at"),
        F.max("cancelled").alias("cancelled"))
    changes = _update_changelog(orders, base, trigger, wait)
    known = latest(spark, changes, ["order_id"], ["ordered_at", "picked_up_at", "cancelled"],
                   "order_id bigint, ordered_at timestamp_ntz, picked_up_at timestamp_ntz, cancelled boolean")
    late = F.col("picked_up_at") > F.col("ordered_at") + F.make_dt_interval(mins=F.lit(limit_minutes))
    waiting = F.col("picked_up_at").isNull() & ~F.col("cancelled")
    return known.where(F.col("ordered_at").isNotNull() & (late | waiting)).select(
        "order_id", "ordered_at", "picked_up_at", whole_minutes("ordered_at", "picked_up_at").alias("waited_minutes"))


# Final results once the whole feed has arrived, stated in DuckDB SQL.
STREAM_CLEAN_ORDER_LINES_SQL = q.CLEAN_LINES

STREAM_CLEAN_COURIER_TRIPS_SQL = q.CLEAN_TRIPS

STREAM_HOURLY_ITEM_VOLUME_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, COUNT(DISTINCT order_id) AS orders,
       COUNT(pizza_id) AS item_count
FROM order_lines GROUP BY window_start
"""

STREAM_COURIER_LIVE_COUNTS_SQL = f"""
SELECT courier_id, COUNT(*) AS trips, COUNT(pickup_time) AS picked_up,
       COUNT(*) FILTER (WHERE cancellation <> '') AS cancelled
FROM ({q.CLEAN_TRIPS}) GROUP BY courier_id
"""

STREAM_DAILY_CUSTOMER_POINTS_SQL = """
SELECT p.customer_id, p.order_date,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN CAST(m.price AS BIGINT) * 20
                     ELSE CAST(m.price AS BIGINT) * 10 END) AS BIGINT) AS points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL GROUP BY p.customer_id, p.order_date
"""

STREAM_ORDER_SESSIONS_SQL = """
WITH o AS (SELECT customer_id, order_id, MIN(order_time) AS t FROM order_lines
           WHERE customer_id IS NOT NULL GROUP BY customer_id, order_id),
g AS (SELECT *, CASE WHEN LAG(t) OVER w IS NULL OR t - LAG(t) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY t)),
s AS (SELECT *, SUM(new) OVER (PARTITION BY customer_id ORDER BY t
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS orders
FROM s GROUP BY customer_id, sid
"""

STREAM_LATE_PICKUPS_SQL = f"""
WITH t AS (SELECT order_id, MIN(pickup_time) AS picked_up_at, BOOL_OR(cancellation <> '') AS cancelled
           FROM ({q.CLEAN_TRIPS}) GROUP BY order_id),
o AS (SELECT order_id, MIN(order_time) AS ordered_at FROM order_lines GROUP BY order_id)
SELECT o.order_id, ordered_at, picked_up_at,
       {q.MINUTES.format(start='ordered_at', end='picked_up_at')} AS waited_minutes
FROM o LEFT JOIN t ON o.order_id = t.order_id
WHERE picked_up_at > ordered_at + INTERVAL 30 MINUTE OR (picked_up_at IS NULL AND NOT coalesce(cancelled, false))
"""
