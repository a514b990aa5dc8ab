"""Relational database round trip and the whole batch run from landed files."""

from __future__ import annotations

import os

import pytest

from conflux import jobs
from conflux.plans.end_to_end import landed_exports, run_pipeline
from conflux.sources.csv_feeds import LoadRejected
from tests.conftest import assert_same_rows
from tests.landing import export, raw_table


def _land(spark, folder, landing):
    for table, path in landed_exports(landing).items():
        export(raw_table(spark, folder, table), path)


def test_pipeline_reruns_to_the_same_report(spark, small_dir, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "warehouse")
    _land(spark, small_dir, landing)
    want = [tuple(r) for r in jobs.processor_summary(spark, small_dir).collect()]
    first = run_pipeline(spark, landing, root).collect()
    assert [tuple(r) for r in first] == want
    assert_same_rows(run_pipeline(spark, landing, root).collect(), want)
    audit = spark.read.parquet(os.path.join(root, "reports", "audit.parquet")).collect()
    assert {r.rule for r in audit} >= {"not_null", "unique"}


def test_pipeline_with_a_bad_file_writes_nothing(spark, small_dir, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "warehouse")
    _land(spark, small_dir, landing)
    bad = landed_exports(landing)["processors"]
    # A deliberately broken export line, made up for the test.
    with open(os.path.join(bad, "part-broken.csv"), "w") as f:
        f.write("id,name,display_name,environment,is_active\nnot-a-uuid,x,X,production,true\n")
    with pytest.raises(LoadRejected):
        run_pipeline(spark, landing, root)
    assert not os.path.exists(os.path.join(root, "raw"))
    assert not os.path.exists(os.path.join(root, "marts"))


def test_command_line_runs_a_job(spark, small_dir, scratch, capsys):
    from conflux.__main__ import job_names, main

    assert {"processor_summary", "run_models", "jdbc_roundtrip"} <= set(job_names())
    main(["job", "processor_summary", small_dir, "--show", "5"])
    assert "Stripe" in capsys.readouterr().out
    out = os.path.join(scratch, "totals.parquet")
    main(["job", "processor_totals", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == 4
