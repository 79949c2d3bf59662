"""Incremental landing of delivered order files, exactly once per file.

Each run takes the files not yet processed, parses and checks their records,
appends valid rows to the landed order table (partitioned by day), invalid
records to the quarantine, and the file names to the processed-file table.
The run's file set is written first, as its own small table; all three
appends carry the run's token and are published once, and a marker closes
the run.  A run that stopped anywhere is finished, with its own file set, at
the start of the next run, so no record lands twice and none is missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle import schemas
from ladle.operators.landing import add_day_partition, round_discount
from ladle.sinks.warehouse import FileSystem, Warehouse, new_token
from ladle.sources import csv_records

LANDED_DROPS = "order_detail_landed"
QUARANTINE = "order_detail_quarantine"
PROCESSED = "order_files_processed"

PROCESSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("run_token", T.StringType())]
)

DROP_COLUMNS = ["file_name", "record_no", *schemas.ORDER_COLUMNS, "dt"]


def _noop(_: str) -> None:
    return None


def landed_rows(flagged: DataFrame) -> DataFrame:
    """Valid records as landed rows: discount to cents, ``dt`` from the order time."""
    rows = csv_records.order_rows(flagged)
    return rows.transform(round_discount).transform(add_day_partition).select(*DROP_COLUMNS)


class OrderDropLoader:
    """Lands new order files of a record table into a warehouse, once each."""

    runs = "_order_drop_runs"
    quarantine, processed = QUARANTINE, PROCESSED

    def __init__(self, warehouse: Warehouse, hook: Callable[[str], None] = _noop):
        self.wh = warehouse
        self.hook = hook
        self.runs_dir = f"{warehouse.location}/{self.runs}"
        self.fs = FileSystem(warehouse.spark, warehouse.root)

    def _processed(self) -> DataFrame:
        if self.wh.exists(self.processed):
            return self.wh.read(self.processed)
        return self.wh.spark.createDataFrame([], PROCESSED_SCHEMA)

    def _open_runs(self) -> list[str]:
        tokens = []
        for name in self.fs.children(self.runs_dir):
            if name.startswith(("_", ".")) or name.endswith(".done"):
                continue
            done = self.fs.exists(f"{self.runs_dir}/{name}.done")
            if not done and self.fs.exists(f"{self.runs_dir}/{name}/_SUCCESS"):
                tokens.append(name)
        return sorted(tokens)

    def _finish(self, records: DataFrame, token: str) -> None:
        files = self.wh.spark.read.parquet(f"{self.runs_dir}/{token}")
        batch = records.join(files, "file_name", "left_semi")
        flagged = csv_records.stored(csv_records.flag_order_records(batch))
        self._take_in(flagged, files, token)
        self.wh.append(csv_records.quarantine(flagged), self.quarantine, (), token=f"{token}-q", hook=self.hook)
        self.hook("appended:quarantine")
        processed = files.select("file_name", F.lit(token).alias("run_token"))
        self.wh.append(processed, self.processed, (), token=f"{token}-p", hook=self.hook)
        self.hook("appended:processed")
        self.fs.touch(f"{self.runs_dir}/{token}.done")

    def _take_in(self, flagged: DataFrame, files: DataFrame, token: str) -> None:
        """Land the valid records of a run's files."""
        self.wh.append(landed_rows(flagged), LANDED_DROPS, ["dt"], token=f"{token}-l", hook=self.hook)
        self.hook("appended:landed")

    def run(self, records: DataFrame) -> int:
        """Finish any stopped run, then land the files not processed yet.

        Returns the number of runs finished or made in this call.
        """
        self.wh.ensure_database()
        done = 0
        for token in self._open_runs():
            self._finish(records, token)
            done += 1
        new_files = records.select("file_name").distinct().join(
            self._processed().select("file_name"), "file_name", "left_anti"
        )
        token = new_token()
        self.hook("select")
        new_files.write.mode("errorifexists").parquet(f"{self.runs_dir}/{token}")
        self.hook("selected")
        self._finish(records, token)
        return done + 1

    def landed(self) -> DataFrame:
        return self.wh.read(LANDED_DROPS).select(*DROP_COLUMNS)

    def quarantined(self) -> DataFrame:
        return self.wh.read(self.quarantine)
