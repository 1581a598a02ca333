"""Publish the reconciliation table for the finance team."""

import logging

from pyspark.sql import DataFrame

from tallyloom.models.reconciliation import (
    RECONCILIATION_CONTRACT,
    select_reportable,
    set_aside,
)
from tallyloom.runtime import cached
from tallyloom.schemas import RECONCILIATION
from tallyloom.sources.stored import StoredTable

log = logging.getLogger(__name__)


def validate_and_publish(
    table: StoredTable, reconciliation: DataFrame, label: str | None = None
) -> DataFrame:
    """Validate and overwrite the reconciliation, or raise `SchemaContractError` and keep the last valid version."""
    return table.replace(RECONCILIATION_CONTRACT.enforce(reconciliation), label)


def publish_reconciliation(
    reconciliation: DataFrame, table: StoredTable, quarantine_table: StoredTable
) -> DataFrame:
    """Publish the reportable rows and read them back. Write the rest to `quarantine_table` and log their count."""
    with cached(reconciliation.select(*RECONCILIATION.names)) as df:
        published = validate_and_publish(table, select_reportable(df))
        quarantined_count = quarantine_table.replace(set_aside(df)).count()
    if quarantined_count:
        log.warning(
            "Set %d rows without an id or a business date aside in %s",
            quarantined_count,
            quarantine_table.path,
        )
    return published
