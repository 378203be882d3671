"""The billing lookup that a reconciliation run has to make, built from its invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCOUNT = ("package_id", "account")
DIGEST_GROUP = 3  # hex digits: an account's line digests are combined in 4096 groups first


def reconciled_packages(requests: DataFrame, run_log: DataFrame) -> DataFrame:
    """(run_id, package_id, lookup) of the reconciliation runs whose log names exactly one package."""
    logged = run_log.groupBy("run_id").agg(F.min("package_id").alias("package_id"), F.max("package_id").alias("last"))
    runs = requests.where(F.col("run_purpose") == "reconciliation").select("run_id", "lookup")
    return runs.join(logged.where(F.col("package_id") == F.col("last")).drop("last"), "run_id")


def account_lookups(parsed: DataFrame) -> DataFrame:
    """Per package and account: provider, covered period, services, lines and the ``input_hash`` of the lines.

    Each line is hashed by its place in the source, its service and its window. The hashes are
    sorted and hashed again in two steps, so neither their order nor their partitioning matters,
    and no account has to be gathered in one task.
    """
    lines = parsed.where("account is not null and period_start is not null and period_end is not null")
    content = F.to_json(F.struct("member_path", "first_row_no", "service_id_normalized", "period_start", "period_end"), {"ignoreNullFields": "false"})

    def combined(digests: str) -> Column:
        return F.sha2(F.array_join(F.sort_array(F.collect_list(digests)), ""), 256)

    groups = lines.withColumn("digest", F.sha2(content, 256)).groupBy(*ACCOUNT, F.left("digest", F.lit(DIGEST_GROUP)).alias("part")).agg(
        F.min("provider").alias("provider"), F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
        F.collect_set("service_id_normalized").alias("services"), F.count(F.lit(1)).alias("lines"), combined("digest").alias("digest"),
    )
    return groups.groupBy(*ACCOUNT).agg(
        F.min("provider").alias("provider"), F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("services")))).alias("service_ids"),
        F.sum("lines").alias("line_count"), combined("digest").alias("input_hash"),
    )


def freeze_billing_lookups(requests: DataFrame, run_log: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per reconciliation run and account of its package, with what its recorded lookup has otherwise.

    ``differs`` names account, period, provider and services (one isn't asked for; more than
    needed may be), and is null for runs without a recorded lookup.
    """
    rows = reconciled_packages(requests, run_log).join(account_lookups(parsed), "package_id")
    same = {
        "account": F.col("lookup.supplier_invoice_account") == F.col("account"),
        "period": (F.col("lookup.period_start") == F.col("period_start")) & (F.col("lookup.period_end") == F.col("period_end")),
        "provider": F.col("lookup.provider") == F.col("provider"),
        "services": F.size(F.array_except("service_ids", "lookup.service_ids")) == 0,
    }
    differs = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in same.items()]))
    return rows.select(
        "run_id", "account", "provider", "period_start", "period_end", "service_ids", "line_count", "input_hash",
        F.when(F.col("lookup").isNotNull(), differs).alias("differs"),
    )
