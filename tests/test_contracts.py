"""Contract audits and staging diagnostics agree with their DuckDB reference queries."""

from __future__ import annotations

import pytest

from conflux import jobs
from conflux.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duck

CHECKS = [
    "check_not_null",
    "check_primary_key",
    "check_unique",
    "check_natural_key",
    "check_foreign_key",
    "check_length",
    "unresolved_merchant_keys",
    "unmapped_statuses",
    "check_scalar_processor",
    "multiplied_by_duplicate_accounts",
    "duplicate_transaction_ids",
]


def test_audit_marts_reports_without_failing(spark, odd_dir):
    got = jobs.audit_marts(spark, odd_dir).collect()
    want = duck(odd_dir).execute(reference_sql("audit_marts")).fetchall()
    assert_same_rows(got, want)
    assert {r.rule for r in got} >= {"not_null", "unique", "natural_key"}


def test_run_models_counts_and_reruns(spark, small_dir):
    first = jobs.run_models(spark, small_dir).collect()
    want = duck(small_dir).execute(reference_sql("run_models")).fetchall()
    assert_same_rows(first, want)
    assert_same_rows(jobs.run_models(spark, small_dir).collect(), want)


def test_models_replace_the_previous_build(spark, small_dir, scratch):
    counts = [jobs.run_models(spark, small_dir, scratch).collect() for _ in range(2)]
    assert_same_rows(*counts)
