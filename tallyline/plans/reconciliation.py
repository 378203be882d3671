"""The reconciliation plan: every stage from landed records to the reports, as lazy frames.

``Reconciliation`` wires the operators together once so each job asks only for the
frames it needs. Small or shared stages that one job reads several times (the member catalog,
the lines, the candidate pairs) are written once to the shared folder; the rest is lazy.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import accounting, lines as line_ops, matching, reports
from tallyline.operators.carriers import annotate_records, member_catalog
from tallyline.plans.materialize import materialize
from tallyline.sources.tables import read_table


class Reconciliation:
    """Lazy frames of one reconciliation over the tables in ``tables_dir``.

    ``store`` writes a shared stage under a name and reads it back.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, mapping: matching.BillingMapping | None = None,
                 store: Callable[[DataFrame, str], DataFrame] = materialize):
        self.spark = spark
        self.tables_dir = tables_dir
        self.mapping = mapping
        self.store = store

    @classmethod
    def from_frames(cls, spark: SparkSession, records: DataFrame, landed: DataFrame, billing: DataFrame | None = None,
                    store: Callable[[DataFrame, str], DataFrame] = materialize):
        self = cls(spark, "", store=store)
        self.__dict__["records"] = records
        self.__dict__["landed"] = landed
        if billing is not None:
            self.__dict__["billing_raw"] = billing
        return self

    # inputs ---------------------------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "carrier_records")

    @cached_property
    def landed(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "landed_files")

    @cached_property
    def billing_raw(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "billing_records")

    # parsing and accounting -----------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return member_catalog(self.records, self.landed)

    @cached_property
    def annotated(self) -> DataFrame:
        return annotate_records(self.records, self.landed, self.catalog)

    @cached_property
    def lines_x(self) -> DataFrame:
        return line_ops.line_fields(self.annotated.filter(F.col("row_class") == "charge"))

    @cached_property
    def normalized(self) -> DataFrame:
        """Normalized lines as a lazy plan, for jobs that read them once."""
        return self.lines_x.select(*line_ops.LINE_COLUMNS)

    @cached_property
    def lines(self) -> DataFrame:
        """Normalized lines written once, for jobs that read them several times."""
        self.catalog = self.store(self.catalog, "members")
        return self.store(self.normalized, "lines")

    @cached_property
    def quarantine(self) -> DataFrame:
        lines = self.lines
        return self.store(accounting.quarantine_packages(self.records, self.landed, lines, self.catalog), "quarantine")

    @cached_property
    def parsed(self) -> DataFrame:
        return self.store(accounting.parse_invoice_packages(self.lines, self.quarantine), "parsed")

    # matching -------------------------------------------------------------------------
    @cached_property
    def billing(self) -> DataFrame:
        return matching.read_billing(self.billing_raw, self.mapping)

    @cached_property
    def pairs(self) -> DataFrame:
        return self.store(matching.retrieve_candidates(self.parsed, self.billing), "pairs")

    @cached_property
    def matches(self) -> DataFrame:
        return matching.classify_matches(self.parsed, self.pairs)

    @cached_property
    def billing_only(self) -> DataFrame:
        return matching.billing_only_records(self.parsed, self.billing, self.pairs)

    @cached_property
    def report_rows(self) -> DataFrame:
        periods = self.parsed.select(*matching.LINE_KEY, "period_start", "period_end")
        m = self.matches.join(periods, matching.LINE_KEY, "left")
        return reports.report_rows(m, self.billing_only)

    @cached_property
    def raw(self) -> DataFrame:
        return reports.raw_report(self.report_rows)

    @cached_property
    def exceptions(self) -> DataFrame:
        return reports.exception_set(self.raw)

    @cached_property
    def exception_lines(self) -> DataFrame:
        """The parsed lines that the exceptions name."""
        named = self.exceptions.filter(F.col("row_kind") == "line").select(*matching.LINE_KEY)
        return named.join(self.parsed, matching.LINE_KEY, "inner")

    @cached_property
    def evidence(self) -> DataFrame:
        return matching.exception_evidence(self.exception_lines, self.billing)

    @cached_property
    def refined(self) -> DataFrame:
        return reports.refined_report(self.raw, self.evidence)
