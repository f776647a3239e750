"""Jobs that load, publish or report into the shared folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators.delivery import TRIP_COLUMNS, clean_trips
from plateflow.operators.merge import merge_latest
from plateflow.plans import loyalty as loyalty_plan
from plateflow.session import source_tag, work_path
from plateflow.sources import Sources
from plateflow.sources.appending import append_missing, read_appended
from plateflow.sources.catalog import publish, read_published
from plateflow.sources.loading import load_tables
from plateflow.sources.reader import source_path
from plateflow.sources.schemas import DELIVERY, LOYALTY

REPORT_COLUMNS = ["month_start", "purchases", "revenue", "customers", "member_purchases",
                  "member_share"]
REPORT_SCHEMA = ("purchases bigint, revenue bigint, customers bigint, member_purchases bigint, "
                 "member_share double, month_start date")


def load_loyalty_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load purchases, menu and memberships into namespace ``loyalty``."""
    return load_tables(spark, source_dir, list(LOYALTY), "loyalty")


def load_delivery_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw delivery feeds and catalogue into namespace ``delivery_raw``."""
    return load_tables(spark, source_dir, list(DELIVERY), "delivery_raw")


def append_feed_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the months of purchases and order lines that are not stored yet; count rows per month.

    Undated purchases form one more batch.  The job can be stopped and run
    again at any time; rows that reach a stored month late are added to it.
    The latest month is sent twice, as feeds do, which adds nothing.
    """
    counts = []
    for name, dated_by in (("purchases", "order_date"), ("order_lines", "order_time")):
        rows = spark.read.parquet(source_path(source_dir, name))
        month = F.trunc(F.col(dated_by).cast("date"), "month")
        folder = work_path(spark, "feeds", source_tag(source_dir), name)
        append_missing(rows, name, folder, month)
        latest_month = rows.agg(F.max(month)).first()[0]
        append_missing(rows.where(F.col(dated_by) >= F.lit(latest_month)), name, folder, month)
        counts.append(read_appended(spark, name, folder).groupBy(month.alias("batch_month"))
                      .agg(F.count(F.lit(1)).alias("rows_stored"))
                      .select(F.lit(name).alias("table_name"), "batch_month", "rows_stored"))
    return reduce(DataFrame.unionByName, counts)


def write_monthly_sales_report(report: DataFrame, path: str) -> None:
    """Write a month-partitioned report; only the months present in ``report`` are replaced."""
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month_start").parquet(path))


def monthly_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the monthly sales report for ``source_dir`` and return it, read back."""
    s = Sources(spark, source_dir)
    report = loyalty_plan.monthly_sales(s.purchases(), s.menu(), s.memberships())
    path = work_path(spark, "reports", "monthly_sales", source_tag(source_dir))
    write_monthly_sales_report(report, path)
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)


def upsert_trips(spark: SparkSession, batch: DataFrame, namespace: str = "trip_state",
                 name: str = "trips") -> DataFrame:
    """Merge a batch of cleaned trips into the state table ``namespace.name`` by order id.

    The batch's row replaces the current row of its order; within a batch, a
    row with a pickup beats one without, then the later pickup wins.  The new
    state is published as a complete version, so the state read by the merge
    is never overwritten while it is read, and a failed merge leaves the
    previous state current.
    """
    try:
        current = read_published(spark, namespace, name)
    except FileNotFoundError:
        current = None
    merged = merge_latest(current, batch.select(*TRIP_COLUMNS), "order_id",
                          preference=["pickup_time", "cancellation", "courier_id"])
    return publish(spark, merged, namespace, name)


def upsert_trip_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the cleaned courier feed of ``source_dir`` into its trips state table."""
    batch = clean_trips(Sources(spark, source_dir).courier_trips())
    return upsert_trips(spark, batch, "trip_state", f"trips_{source_tag(source_dir)}")
