"""Keeping the results of reconciliations for good, as far as a policy allows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.matching import LINE_KEY
from tallyline.plans.versions import complete_versions, newest_version, write_version


@dataclass(frozen=True)
class PersistencePolicy:
    """What may be persisted. Both gates are closed unless opened, and neither opens the other."""

    core_rows: bool = False
    accepted_resolutions: bool = False


def accepted_resolutions(refined: DataFrame) -> DataFrame:
    """The rows of a refined report whose resolution a reviewer accepted."""
    return refined.where("review_status = 'accepted'")


def persist_results(raw: DataFrame, resolutions: DataFrame, policy: PersistencePolicy, target: str) -> DataFrame:
    """Write what the policy lets through under ``target``; one row per gate says what happened.

    What is persisted replaces what an earlier run persisted, once it is complete. Rows lie sorted
    by run (their package), so that one run is read from few files, and a very large one is
    written by several tasks. A closed gate writes nothing and leaves what is there.
    """
    spark, outcomes = raw.sparkSession, []
    for gate, rows in {"core_rows": raw, "accepted_resolutions": resolutions}.items():
        if getattr(policy, gate):
            versions = complete_versions(spark, f"{target}/{gate}")
            write_version(rows.sort(*LINE_KEY, "candidate_id"), f"{target}/{gate}", max(versions, default=-1) + 1)
            outcomes.append((gate, "written", read_persisted(spark, target, gate).count()))
        else:
            outcomes.append((gate, "skipped", 0))
    return spark.createDataFrame(outcomes, "gate string, status string, rows_written bigint")


def read_persisted(spark: SparkSession, target: str, gate: str = "core_rows") -> DataFrame | None:
    """The rows that the latest complete run persisted through ``gate``, or None if there are none."""
    newest = newest_version(spark, f"{target}/{gate}")
    return spark.read.parquet(newest) if newest else None
