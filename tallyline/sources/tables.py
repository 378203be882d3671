"""Reading the input tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside a tables folder. Reads
are lazy and schema-on-read, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RECONCILIATION_TABLES = ("landed_files", "carrier_records", "billing_records", "run_log")
CHANGE_CONTROL_TABLES = (
    "tenant_map", "directory_users", "tickets", "journal_entries", "claims",
    "ticket_events", "envelopes", "attempt_reports",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named table of ``tables_dir``; a missing table is an error, never an empty frame."""
    return spark.read.parquet(table_path(tables_dir, name))

