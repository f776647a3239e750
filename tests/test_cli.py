"""The command line lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from plateflow.__main__ import main


def test_list(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "customer_spend: Total price paid per customer." in out


def test_run_writes_parquet(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "weekly")
    main(["weekly_signups", sf001, target])
    written = spark.read.parquet(target)
    assert written.columns == ["week_number", "courier_count"]
    assert written.count() > 0
