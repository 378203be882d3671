"""A reconciliation that was cut off ends like one that ran through."""

import shutil

import pytest
from tallyline import jobs
from tallyline.operators import matching


def test_a_completed_stage_is_not_computed_again(spark, sf001, monkeypatch):
    run = f"through-{spark.sparkContext.applicationId}"
    rows = jobs.resume_reconciliation_run(spark, sf001, run).count()
    monkeypatch.setattr(matching, "retrieve_candidates", lambda lines, billing: billing.selectExpr(
        "candidate_id package_id", "assert_true(false) member_path", "1L first_row_no", "candidate_id", "customer_service_id", "amount billed_amount",
    ))
    assert jobs.resume_reconciliation_run(spark, sf001, run).count() == rows
