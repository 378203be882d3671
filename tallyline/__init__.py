"""Supplier-invoice reconciliation and ticketed change-control audit on Apache Spark."""

__version__ = "0.1.0"
