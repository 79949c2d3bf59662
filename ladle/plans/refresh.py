"""The scheduled refresh: landing, then transformation, into one warehouse.

Landing replaces the landed tables whole from the current source tables.
Transformation enriches the landed rows, appends them to the enriched history
tables, joins restaurants to orders and exports the two reports.  Every step
is idempotent for a given ``run_id``: each table is written once per run, and
exports give the same state when repeated.  A refresh that stopped at any point
is therefore finished by calling it again with the same ``run_id``, which goes
on from the tables that the run has landed and still stand; the warehouse then
holds exactly one copy of that run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle import schemas
from ladle.operators import enrich, landing, reports
from ladle.sinks.csv_export import export_csv, read_export
from ladle.session import shared_dir
from ladle.sinks.warehouse import Warehouse
from ladle.sources.jdbc import balanced_slices, read_jdbc

LANDED_ORDERS = "order_detail"
LANDED_RESTAURANTS = "restaurant_detail"
ENRICHED_ORDERS = "order_detail_enriched"
ENRICHED_RESTAURANTS = "restaurant_detail_enriched"
DISCOUNT_REPORT = "avg_discount_by_category"
BIN_REPORT = "row_count_by_cooking_bin"
WAREHOUSE_TABLES = (LANDED_ORDERS, LANDED_RESTAURANTS, ENRICHED_ORDERS, ENRICHED_RESTAURANTS)

DISCOUNT_REPORT_SCHEMA = "category string, avg_discount decimal(24,2)"
BIN_REPORT_SCHEMA = "cooking_bin int, row_count bigint"


def _noop(_: str) -> None:
    return None


@dataclass
class RefreshTarget:
    """Where a refresh writes: a warehouse database and a report folder."""

    warehouse: Warehouse
    export_dir: str

    def export_path(self, report: str) -> str:
        return f"{self.export_dir.rstrip('/')}/{report}"


def land_orders(
    target: RefreshTarget, orders: DataFrame, hook: Callable[[str], None] = _noop, run_id: str | None = None
) -> DataFrame:
    """Overwrite the landed orders, partitioned by day, and read them back.

    They are written after a shuffle by ``dt``, so each task writes few day
    folders and a hot day is split over several tasks.
    """
    landed = landing.spread_by_day(landing.land_orders(orders))
    target.warehouse.overwrite(landed, LANDED_ORDERS, ["dt"], hook, run_id)
    hook("landed:orders")
    return target.warehouse.read(LANDED_ORDERS)


def land_restaurants(
    target: RefreshTarget, restaurants: DataFrame, hook: Callable[[str], None] = _noop, run_id: str | None = None
) -> DataFrame:
    """Overwrite the landed restaurants, all in partition ``latest``, and read them back."""
    target.warehouse.overwrite(landing.land_restaurants(restaurants), LANDED_RESTAURANTS, ["dt"], hook, run_id)
    hook("landed:restaurants")
    return target.warehouse.read(LANDED_RESTAURANTS)


def land(
    target: RefreshTarget,
    orders: DataFrame,
    restaurants: DataFrame,
    hook: Callable[[str], None] = _noop,
    run_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite both landed tables, once per ``run_id``, and read them back through the catalog."""
    return land_orders(target, orders, hook, run_id), land_restaurants(target, restaurants, hook, run_id)


def land_from_database(
    target: RefreshTarget,
    url: str,
    properties: dict[str, str] | None = None,
    label: str = "warehouse",
    slices: int = 8,
    slice_by: tuple[str, str] = ("price", "latitude"),
) -> tuple[DataFrame, DataFrame]:
    """Land both source tables of a relational database; read them back with a ``Source`` label.

    Each table is read in up to ``slices`` ranges of a column with about as many rows each; ``slice_by`` names
    the columns, of orders and of restaurants, as the database's own SQL writes them.
    """
    spark = target.warehouse.spark
    sources = (("ORDER_DETAIL", schemas.ORDER_SOURCE), ("RESTAURANT_DETAIL", schemas.RESTAURANT_SOURCE))
    read = []
    for (table, schema), column in zip(sources, slice_by, strict=True):
        ranges = balanced_slices(spark, url, table, column, slices, properties)
        read.append(read_jdbc(spark, url, table, properties, schema=schema, predicates=ranges))
    landed = land(target, *read)
    return landing.add_source_tag(landed[0], label), landing.add_source_tag(landed[1], label)


def partition_counts(target: RefreshTarget) -> DataFrame:
    """Rows per landed table and ``dt`` partition, read back from the tables."""
    wh = target.warehouse
    parts = [
        wh.read(t).groupBy("dt").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "dt", "row_count"
        )
        for t in (LANDED_ORDERS, LANDED_RESTAURANTS)
    ]
    return parts[0].unionByName(parts[1])


def transform(
    target: RefreshTarget,
    landed_orders: DataFrame,
    landed_restaurants: DataFrame,
    run_id: str,
    hook: Callable[[str], None] = _noop,
) -> tuple[DataFrame, DataFrame]:
    """Enrich, append the history tables, build and export both reports.

    Returns the two reports as read back from their exports.  The per
    restaurant summary both reports come from is computed once and checkpointed.
    """
    wh = target.warehouse
    er = enrich.enrich_restaurants(landed_restaurants).select(*schemas.RESTAURANT_COLUMNS, "cooking_bin", "dt")
    eo = enrich.enrich_orders(landed_orders).select(*schemas.ORDER_COLUMNS, "discount_no_null", "dt")
    wh.append(er, ENRICHED_RESTAURANTS, ["dt"], token=f"{run_id}-r", hook=hook)
    hook("appended:restaurants")
    # Landed orders are read back from a table laid out by day, so each scan
    # task already holds one day's files and no shuffle is needed to write by day.
    wh.append(eo, ENRICHED_ORDERS, ["dt"], token=f"{run_id}-o", hook=hook)
    hook("appended:orders")
    spark = landed_orders.sparkSession
    shared_dir(spark)
    # One row per restaurant, written once to the shared checkpoint folder:
    # both exports read it, and a lost executor does not rescan the orders.
    summary = reports.restaurant_order_summary(er, eo).checkpoint(eager=True)
    export_csv(reports.avg_discount_by_category(summary), target.export_path(DISCOUNT_REPORT))
    hook("exported:discount")
    export_csv(reports.row_count_by_cooking_bin(summary), target.export_path(BIN_REPORT))
    hook("exported:bins")
    return (
        read_export(spark, target.export_path(DISCOUNT_REPORT), DISCOUNT_REPORT_SCHEMA),
        read_export(spark, target.export_path(BIN_REPORT), BIN_REPORT_SCHEMA),
    )


def refresh(
    target: RefreshTarget,
    orders: DataFrame,
    restaurants: DataFrame,
    run_id: str | None = None,
    hook: Callable[[str], None] = _noop,
) -> tuple[DataFrame, DataFrame]:
    """One complete refresh; call again with the same ``run_id`` to finish a stopped one.

    When landing fails the exception propagates and transformation never runs.
    """
    run_id = run_id or uuid.uuid4().hex
    landed_orders, landed_restaurants = land(target, orders, restaurants, hook, run_id)
    return transform(target, landed_orders, landed_restaurants, run_id, hook)


def warehouse_audit(target: RefreshTarget) -> DataFrame:
    """Row counts of the four warehouse tables over all their partitions."""
    wh = target.warehouse
    return reports.row_count_audit({t: wh.read(t) for t in WAREHOUSE_TABLES})


def full_refresh(
    target: RefreshTarget, orders: DataFrame, restaurants: DataFrame, runs: int = 2
) -> DataFrame:
    """``runs`` complete refreshes over the same sources, then the audit."""
    if runs < 1:
        raise ValueError("runs must be at least 1")
    for _ in range(runs):
        refresh(target, orders, restaurants)
    return warehouse_audit(target)


def keep_latest_copies(target: RefreshTarget, keep: int = 1) -> None:
    """Trim both enriched tables to what their latest ``keep`` runs wrote."""
    for table in (ENRICHED_ORDERS, ENRICHED_RESTAURANTS):
        target.warehouse.keep_latest_runs(table, keep)


def new_target(spark: SparkSession, root: str, database: str) -> RefreshTarget:
    """A refresh target with its tables and exports below ``root``."""
    return RefreshTarget(Warehouse(spark, f"{root}/warehouse", database), f"{root}/exports")
