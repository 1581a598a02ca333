"""Change-data-capture and ledger reconciliation on Apache Spark."""

__version__ = "0.1.0"
