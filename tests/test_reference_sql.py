"""Every job with a DuckDB statement matches it on the generated tables and on the odd copy.

The odd copy holds NULLs, repeated rows and repeated keys in every table.
"""

from __future__ import annotations

import os

import pytest

from plateflow.catalog import JOBS, REFERENCE_SQL
from tests.oracle import duckdb_rows, same_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, dataset, name):
    source_dir = os.path.join(data_root, dataset)
    result = JOBS[name](spark, source_dir)
    columns, expected = duckdb_rows(source_dir, REFERENCE_SQL[name])
    assert result.columns == columns
    ok, why = same_rows([tuple(r) for r in result.collect()], expected)
    assert ok, why
