"""The restaurant dimension as a warehouse table that delivered records update.

An update takes in the delivered files that it has not seen before: their valid
records go to a change log, invalid ones to a quarantine table and the files to
a list of deliveries, each once per update.  The dimension table is then
replaced by the base merged with the latest logged record of each id, so a
record delivered late still loses to one with a greater (file_time, file_name,
record_no), and merging the same files again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle import schemas
from ladle.operators import dimension
from ladle.session import shared_dir
from ladle.sinks.warehouse import Warehouse
from ladle.sources import csv_records


class DimensionStore:
    """The restaurant dimension of one warehouse."""

    def __init__(self, warehouse: Warehouse, base: DataFrame, name: str = "restaurant_detail"):
        self.wh = warehouse
        self.base = base
        self.table = name
        self.changes = f"{name}_changes"
        self.quarantine = f"{name}_quarantine"
        self.deliveries = f"{name}_deliveries"

    def apply(self, records: DataFrame, token: str | None = None) -> None:
        """Merge whole delivered files into the dimension table.

        Without a token the update is named by its new files, so that one
        which stopped part way is finished by applying the same files again.
        """
        if self.wh.exists(self.deliveries):
            records = records.join(self.wh.read(self.deliveries), "file_name", "left_anti")
        shared_dir(self.wh.spark)
        files = records.select("file_name").distinct().checkpoint()
        mark = F.sum(F.xxhash64("file_name").cast("decimal(20,0)"))
        new, total = files.agg(F.count("*"), mark).first()
        if new:
            token = token or f"files-{new}-{total}"
            flagged = csv_records.stored(csv_records.flag_restaurant_records(records))
            self.wh.append(csv_records.restaurant_rows(flagged), self.changes, (), token=f"{token}-c")
            self.wh.append(csv_records.quarantine(flagged), self.quarantine, (), token=f"{token}-q")
            self.wh.append(files, self.deliveries, (), token=f"{token}-d")
        self.wh.overwrite(self._merged(), self.table)

    def _merged(self) -> DataFrame:
        if not self.wh.exists(self.changes):
            return self.base.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RESTAURANT_SOURCE.fields])
        return dimension.restaurant_upsert(self.base, self.wh.read(self.changes))

    def current(self) -> DataFrame:
        """The dimension table; before the first update, the base."""
        return self.wh.read(self.table) if self.wh.exists(self.table) else self._merged()
