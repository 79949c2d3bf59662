"""Landed orders and reports kept current by delivered files, without reloading the sources.

A delivered record corrects the order whose id it bears: the record with the
greatest (file_time, file_name, record_no) of all files becomes the order's only
row.  A run logs the valid records of its new files, finds the orders that they
change and rewrites the days on which those stand; all other days keep their
files.  What a replaced row counted in the reports is subtracted and the share of
the new one added, so the reports follow from totals per restaurant alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle import schemas
from ladle.operators import enrich, landing, reports
from ladle.plans.dimension_store import DimensionStore
from ladle.plans.drops import OrderDropLoader, landed_rows
from ladle.plans.refresh import BIN_REPORT, DISCOUNT_REPORT, LANDED_ORDERS, LANDED_RESTAURANTS, RefreshTarget
from ladle.session import shared_dir
from ladle.sinks.csv_export import export_csv

CHANGES = "order_detail_changes"
TOTALS = "restaurant_order_totals"

#: Up to so many ids of replaced rows are sent to every task.
SENT_IDS = 500_000

_COUNTS = ["order_rows", "discount_rows", "discount_sum"]


class OrderCorrections(OrderDropLoader):
    """Merges new order files of a record table into the landed orders, once each.

    Records without an id each add a row.  Landed rows without an id, or with one
    that no valid record bears, stay as they are.  A run that stopped anywhere is
    finished at the start of the next one.
    """

    runs = "_order_correction_runs"
    quarantine, processed = "order_corrections_quarantine", "order_corrections_processed"

    def _take_in(self, flagged: DataFrame, files: DataFrame, token: str) -> None:
        times = flagged.groupBy("file_name").agg(F.max("file_time").alias("file_time"))
        rows = landed_rows(flagged).join(times, "file_name")
        self.wh.append(rows, CHANGES, (), token=f"{token}-c", hook=self.hook)
        self.hook("appended:changes")
        if not self.wh.replaced(LANDED_ORDERS, token):
            self._merge(files, token)

    def _merge(self, files: DataFrame, token: str) -> None:
        landed, logged = self.wh.read(LANDED_ORDERS), self.wh.read(CHANGES)
        self.wh.append(reports.order_totals(landed), TOTALS, (), token="landed")
        shared_dir(self.wh.spark)
        new = logged.join(files, "file_name", "left_semi").select(*schemas.ORDER_COLUMNS, "dt")
        ids = new.select("id").dropna().distinct().checkpoint()
        # The landed rows are searched for the delivered ids once.
        held = landed.join(ids, "id", "left_semi").checkpoint()
        changed = _changed_orders(held, logged, ids).checkpoint()
        added = changed.unionByName(new.where("id is null"))
        removed = held.join(changed, "id", "left_semi").select("id", "dt", "restaurant_id", "discount").checkpoint()
        # As many as the orders have days, however many rows.
        days = [r.dt for r in added.select("dt").union(removed.select("dt")).distinct().collect()]
        if not days:
            return
        less = [(-F.col(c)).cast(schemas.DISCOUNT_SUM if c == "discount_sum" else "bigint").alias(c) for c in _COUNTS]
        shares = reports.order_totals(added).unionByName(reports.order_totals(removed).select("restaurant_id", *less))
        self.wh.append(shares, TOTALS, (), token=f"{token}-t", hook=self.hook)
        self.hook("appended:totals")
        touched = F.col("dt").isin([day for day in days if day is not None])
        if None in days:
            touched = F.coalesce(touched, F.lit(True))
        gone = removed.select("id").distinct().checkpoint()
        stays = landed.where(touched)
        if gone.count() <= SENT_IDS:
            # Rows that stay are read by day and needn't be moved to be written by day again.
            rows = stays.join(F.broadcast(gone), "id", "left_anti").unionByName(landing.spread_by_day(added))
        else:
            rows = landing.spread_by_day(stays.join(gone, "id", "left_anti").unionByName(added))
        self.wh.replace_partitions(rows, LANDED_ORDERS, "dt", days, token, self.hook)

    def landed(self) -> DataFrame:
        return self.wh.read(LANDED_ORDERS).select(*schemas.ORDER_COLUMNS, "dt")

    def totals(self) -> DataFrame:
        """Order rows, discounts and their sum per restaurant id, as the landed orders now have them."""
        if not self.wh.exists(TOTALS):
            return reports.order_totals(self.landed())
        sums = [F.sum(c).cast(schemas.DISCOUNT_SUM if c == "discount_sum" else "bigint").alias(c) for c in _COUNTS]
        return self.wh.read(TOTALS).groupBy("restaurant_id").agg(*sums)


def _changed_orders(held: DataFrame, logged: DataFrame, ids: DataFrame) -> DataFrame:
    """The latest record of each of some ids, unless ``held``, their landed rows, is just that row."""
    values = [c for c in [*schemas.ORDER_COLUMNS, "dt"] if c != "id"]
    records = logged.join(ids, "id", "left_semi").groupBy("id")
    latest = records.agg(F.max(F.struct("file_time", "file_name", "record_no", F.struct(*values).alias("row"))).alias("last"))
    held = held.groupBy("id").agg(F.count("*").alias("n"), F.max(F.struct(*values)).alias("row"))
    same = F.col("n").eqNullSafe(1) & F.col("last.row").eqNullSafe(F.col("row"))
    return latest.join(held, "id", "left").where(~same).select("id", "last.row.*").select(*schemas.ORDER_COLUMNS, "dt")


class IncrementalRefresh:
    """Brings the landed tables and both exported reports up to date with newly delivered files.

    Both tables must have been landed.  How files are spread over runs doesn't change the result, and a
    run without new files leaves it as it is.
    """

    def __init__(self, target: RefreshTarget):
        self.target = target
        self.orders = OrderCorrections(target.warehouse)
        self.restaurants = DimensionStore(target.warehouse, target.warehouse.read(LANDED_RESTAURANTS), "restaurant_dimension")

    def run(self, order_records: DataFrame, restaurant_records: DataFrame) -> None:
        wh = self.target.warehouse
        self.restaurants.apply(restaurant_records)
        wh.overwrite(landing.land_restaurants(self.restaurants.current()), LANDED_RESTAURANTS, ["dt"])
        self.orders.run(order_records)
        restaurants = enrich.enrich_restaurants(wh.read(LANDED_RESTAURANTS))
        summary = reports.summary_of_totals(restaurants, self.orders.totals()).checkpoint()
        export_csv(reports.avg_discount_by_category(summary), self.target.export_path(DISCOUNT_REPORT))
        export_csv(reports.row_count_by_cooking_bin(summary), self.target.export_path(BIN_REPORT))
