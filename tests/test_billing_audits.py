"""Missing invoices, customer margins and persisted results, on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from tallyline.operators import persistence

KEY = "package_id string, member_path string, first_row_no bigint"


def month(m, day=1):
    return dt.date(2024, m, day)


def test_gates_are_independent_and_a_rerun_replaces(spark, tmp_path):
    rows = lambda *names: spark.createDataFrame([(n, "m", 1, None, "accepted" if n == "b" else "pending") for n in names], f"{KEY}, candidate_id string, review_status string")
    target, policy = str(tmp_path / "kept"), persistence.PersistencePolicy

    def run(policy, *names):
        report = rows(*names)
        return [tuple(r) for r in persistence.persist_results(report, persistence.accepted_resolutions(report), policy, target).collect()]

    assert run(policy(), "a") == [("core_rows", "skipped", 0), ("accepted_resolutions", "skipped", 0)]
    assert persistence.read_persisted(spark, target) is None
    assert run(policy(core_rows=True), "a", "b", None) == [("core_rows", "written", 3), ("accepted_resolutions", "skipped", 0)]
    assert run(policy(core_rows=True), "b", "c") == [("core_rows", "written", 2), ("accepted_resolutions", "skipped", 0)]
    assert run(policy(accepted_resolutions=True), "b", "d") == [("core_rows", "skipped", 0), ("accepted_resolutions", "written", 1)]
    assert {r["package_id"] for r in persistence.read_persisted(spark, target).collect()} == {"b", "c"}
    assert [r["package_id"] for r in persistence.read_persisted(spark, target, "accepted_resolutions").collect()] == ["b"]
