"""Exports and fault injection drills based on the source transaction extract in `data_dir`.

Under `target`, settlement files are written to `settlements/` and the ground truth to `answer_key/`, which no loader reads.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyloom.models.ledger import ledger_from_extract
from tallyloom.models.reconciliation import reconcile
from tallyloom.models.staging import stage_settlements
from tallyloom.period import EXTRACT_DATE
from tallyloom.runtime import new_work_folder
from tallyloom.sources.answer_key import read_answer_key, write_answer_key
from tallyloom.sources.settlement_files import read_settlements, write_settlements
from tallyloom.sources.tables import read_table


def _read_source_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_transactions")
