"""Loading source files into a catalog namespace as typed tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateflow.sources.catalog import ensure_namespace, publish
from plateflow.sources.reader import source_path
from plateflow.sources.schemas import declared_schema

log = logging.getLogger(__name__)


def schema_mismatch(actual: StructType, declared: StructType) -> list[str]:
    """Differences between a file's schema and the declared one (names and types)."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = [f"missing column {n}" for n in want if n not in have]
    problems += [f"unexpected column {n}" for n in have if n not in want]
    problems += [f"{n} is {have[n].simpleString()}, declared {t.simpleString()}"
                 for n, t in want.items() if n in have and have[n] != t]
    return problems


def load_tables(spark: SparkSession, source_dir: str, names: list[str],
                namespace: str) -> DataFrame:
    """Load each source into ``namespace`` as a typed table; return (table_name, rows_loaded).

    A source whose columns or types differ from its declared schema is
    refused and nothing is written for it.  Every row is kept, repeats and
    NULLs included.  Each table is published as a complete new version, so a
    rerun (or a rerun after a stop) leaves exactly one copy per table.  The
    row counts are read from the written tables.
    """
    ensure_namespace(spark, namespace)
    counts = []
    for name in names:
        raw = spark.read.parquet(source_path(source_dir, name))
        declared = declared_schema(name)
        problems = schema_mismatch(raw.schema, declared)
        if problems:
            log.warning("refusing %s: %s", name, "; ".join(problems))
            continue
        table = publish(spark, raw.select(*declared.fieldNames()), namespace, name.lower())
        counts.append(table.agg(F.count(F.lit(1)).alias("rows_loaded"))
                      .select(F.lit(name.lower()).alias("table_name"), "rows_loaded"))
    if not counts:
        return spark.createDataFrame([], "table_name string, rows_loaded bigint")
    return reduce(DataFrame.unionByName, counts)
