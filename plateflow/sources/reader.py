"""Reading source tables with their declared schemas.

A source table is a Parquet file or folder named ``<table>.parquet`` under
a source directory.  Readers only declare the scan; Catalyst prunes the
columns a query does not use and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateflow.sources.schemas import declared_schema


def source_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir``."""
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parquet")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, casting where types differ.

    Casts that are no-ops vanish in the optimized plan, so a file already in
    the declared layout is scanned as is.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"source lacks declared columns {missing}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if present[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` in its declared schema."""
    return conform(spark.read.parquet(source_path(source_dir, name)), declared_schema(name))


def stream_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` as a stream of arriving files, declared schema.

    A folder is watched for new files.  A single file is matched through a
    glob, since a streaming file source needs a directory or a pattern.
    """
    path = source_path(source_dir, name)
    if os.path.isfile(path):
        # Turn the last character into a one-letter class so the path becomes a pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(declared_schema(name)).parquet(path)


class Sources:
    """Lazy access to every source table under one directory.

    ``Sources(spark, "/data/day=2024-01-01").order_lines()`` declares a scan
    of ``order_lines.parquet`` in its declared schema.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def purchases(self) -> DataFrame:
        return self.table("purchases")

    def menu(self) -> DataFrame:
        return self.table("menu")

    def memberships(self) -> DataFrame:
        return self.table("memberships")

    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    def courier_trips(self) -> DataFrame:
        return self.table("courier_trips")

    def couriers(self) -> DataFrame:
        return self.table("couriers")

    def pizza_types(self) -> DataFrame:
        return self.table("pizza_types")

    def pizza_recipes(self) -> DataFrame:
        return self.table("pizza_recipes")

    def toppings(self) -> DataFrame:
        return self.table("toppings")

    def pizza_prices(self) -> DataFrame:
        return self.table("pizza_prices")

    def topping_prices(self) -> DataFrame:
        return self.table("topping_prices")
