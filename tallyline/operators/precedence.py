"""Matching invoice lines to billing records under several rules, the strongest evidence first.

A record is reached by its service and supplier invoice account (rule 1), by its service and the
provider's account for it (rule 2), or by account alone if it names no service (rule 3). Only the
best rule that reaches anything counts for a line, and only rule 1 can settle it.

Lines of one account, service and window have the same candidates, so each such question is
answered once. All rules share one join: a record is listed under every key that may find it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import populated
from tallyline.operators.matching import LINE_KEY, billing_in_scope, covered_months, first_shared_month, overlaps
from tallyline.operators.reports import REPORT_COLUMNS

WINDOW = ("provider", "account", "period_start", "period_end")
ANY_SERVICE = ""  # a normalized service id is never empty
RESULT_COLUMNS = [*REPORT_COLUMNS[:-1], "rule", "candidates", "status"]
BY_SERVICE, BY_PROVIDER_ACCOUNT, BY_ACCOUNT = 1, 2, 3


def _keys_of(billing: DataFrame) -> DataFrame:
    """Each billing record under the account and service by which each rule finds it."""
    service = F.col("supplier_service_id_normalized")
    keys = F.array(
        F.struct(F.lit(BY_SERVICE).alias("rule"), F.col("supplier_invoice_account").alias("account"), service.alias("service")),
        F.struct(F.lit(BY_PROVIDER_ACCOUNT).alias("rule"), F.col("service_provider_account").alias("account"), service.alias("service")),
        F.struct(F.lit(BY_ACCOUNT).alias("rule"), F.col("supplier_invoice_account").alias("account"), F.when(service.isNull(), ANY_SERVICE).alias("service")),
    )
    return billing.select(
        "provider", "candidate_id", "supplier_invoice_account", "service_provider_account",
        F.col("period_start").alias("b_start"), F.col("period_end").alias("b_end"), F.inline(keys),
    ).where("provider is not null and account is not null and service is not null and b_start is not null and b_end is not null")


def candidates_by_rule(lines: DataFrame, billing: DataFrame) -> DataFrame:
    """(window, service, rule, candidate_id, differs): what each rule finds for each question.

    Rule 3 answers for the whole account, with the service ANY_SERVICE. ``differs`` tells that one
    of the record's two accounts is filled but isn't the line's.
    """
    asked = lines.select(*WINDOW, F.explode(F.array("service_id_normalized", F.lit(ANY_SERVICE))).alias("service")).distinct()
    asked = asked.where(" and ".join(f"{c} is not null" for c in (*WINDOW, "service")))
    asked = asked.select("*", F.explode(covered_months(F.col("period_start"), F.col("period_end"))).alias("month"))
    keys = _keys_of(billing).select("*", F.explode(covered_months(F.col("b_start"), F.col("b_end"))).alias("month"))
    ends = [F.col(c) for c in ("period_start", "period_end", "b_start", "b_end")]
    # a pair that shares several months is found in the first
    found = keys.join(asked, ["provider", "account", "service", "month"]).where(overlaps(*ends) & (F.col("month") == first_shared_month(*ends)))

    def other(account: str) -> Column:
        return F.coalesce(populated(F.col(account)) & (F.col(account) != F.col("account")), F.lit(False))

    return found.select(*WINDOW, "service", "rule", "candidate_id", (other("supplier_invoice_account") | other("service_provider_account")).alias("differs"))


def match_by_precedence(lines: DataFrame, billing: DataFrame, found: DataFrame) -> DataFrame:
    """Report rows with ``rule`` and ``candidates``: every line under its best rule, then what no line reached.

    ``found`` holds the stored ``candidates_by_rule``. The status is, whatever applies first:
    no_match; multi_match; conflict (the record's accounts name another one than the line's);
    provisional (rule 2); incomplete_evidence (rule 3); auto_matched. Candidates of a weaker rule than
    a line's best one never count for it, not even to settle a tie.
    """
    answer = (F.count(F.lit(1)).alias("n"), F.min("candidate_id").alias("only"), F.bool_or("differs").alias("differs"))
    answers = found.groupBy(*WINDOW, "service", "rule").agg(*answer)
    best = answers.groupBy(*WINDOW, "service").agg(F.min(F.struct("rule", "n", "only", "differs")).alias("best"))
    own = best.where(F.col("service") != ANY_SERVICE).withColumnRenamed("service", "service_id_normalized")
    general = best.where(F.col("service") == ANY_SERVICE).select(*WINDOW, F.col("best").alias("general"))
    judged = lines.join(own, [*WINDOW, "service_id_normalized"], "left").join(general, [*WINDOW], "left").withColumn("best", F.coalesce("best", "general"))

    n = F.coalesce("best.n", F.lit(0)).cast("bigint")
    status = (
        F.when(n == 0, "no_match").when(n > 1, "multi_match").when(F.col("best.differs"), "conflict")
        .when(F.col("best.rule") == BY_PROVIDER_ACCOUNT, "provisional").when(F.col("best.rule") == BY_ACCOUNT, "incomplete_evidence")
        .otherwise("auto_matched")
    )
    rows = judged.select(
        F.lit("line").alias("row_kind"), *LINE_KEY, F.when(n == 1, F.col("best.only")).alias("candidate_id"), "provider", "account",
        F.col("amount").cast("decimal(18,6)").alias("amount"), status.alias("status"), F.col("best.rule").alias("rule"), n.alias("candidates"), "period_start",
    )

    # a question's candidates are those of its best rule; the general ones count where a line fell back on them
    questions = lines.select(*WINDOW, "service_id_normalized").distinct().join(own.select(*WINDOW, "service_id_normalized", "best.rule"), [*WINDOW, "service_id_normalized"], "left")
    fell_back = questions.where("rule is null").select(*WINDOW).distinct()
    used = found.join(best.select(*WINDOW, "service", "best.rule"), [*WINDOW, "service", "rule"], "left_semi")
    used = used.where(F.col("service") != ANY_SERVICE).union(used.where(F.col("service") == ANY_SERVICE).join(fell_back, [*WINDOW], "left_semi").select(used.columns))
    unreached = billing_in_scope(lines, billing).join(used.select("candidate_id"), "candidate_id", "left_anti")
    return rows.unionByName(unreached.select(
        F.lit("billing_only").alias("row_kind"), "candidate_id", "provider", F.col("supplier_invoice_account").alias("account"),
        F.col("amount").cast("decimal(18,6)").alias("amount"), F.lit("billing_only").alias("status"), F.lit(0).cast("bigint").alias("candidates"), "period_start",
    ), allowMissingColumns=True)
