"""Named jobs over a folder of source tables.

Each function takes a session and the folder holding the Parquet source tables
(``order_detail``, ``restaurant_detail``, ``order_detail_csv``,
``restaurant_detail_csv``) and returns the job's result as a DataFrame.  Jobs
that write tables or files do so below a fresh folder inside the session's
shared checkpoint folder (``spark.checkpoint.dir``) and return what they read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle import schemas
from ladle.operators import approx, demand, dimension, duplicates, enrich, files, landing, pooling, profiles, reports, suggestions
from ladle.operators.join import restaurant_order_join as join_restaurants_orders
from ladle.plans import refresh as plan
from ladle.plans.corrections import IncrementalRefresh, OrderCorrections
from ladle.plans.dimension_store import DimensionStore
from ladle.plans.drops import OrderDropLoader
from ladle.session import new_work_dir, shared_dir, unique_name
from ladle.sinks.csv_export import export_csv, read_export
from ladle.sinks.warehouse import Warehouse
from ladle.sources import csv_records
from ladle.sources import tables as src


# -- shared inputs -----------------------------------------------------------
def enriched_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurants as landed and enriched in one run, without writing them."""
    return enrich.enrich_restaurants(landing.land_restaurants(src.read_restaurants(spark, folder)))


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders as landed and enriched in one run, without writing them."""
    return enrich.enrich_orders(landing.land_orders(src.read_orders(spark, folder)))


def landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders as landed (discount to cents, ``dt``), without writing them."""
    return landing.land_orders(src.read_orders(spark, folder))


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.restaurant_order_summary(
        enriched_restaurants(spark, folder), enriched_orders(spark, folder)
    )


def _target(spark: SparkSession, name: str) -> plan.RefreshTarget:
    return plan.new_target(spark, new_work_dir(spark, name), unique_name("food"))


# -- reports -----------------------------------------------------------------
def avg_discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean landed discount per restaurant category over the restaurant-order join."""
    return reports.avg_discount_by_category(_summary(spark, folder))


def row_count_by_cooking_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Joined restaurant-order rows per cooking-time bin."""
    return reports.row_count_by_cooking_bin(_summary(spark, folder))


def restaurant_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per restaurant: bin, order rows, discount rows and sum, joined rows."""
    return _summary(spark, folder)


def restaurant_order_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every enriched restaurant with each of its enriched orders."""
    return join_restaurants_orders(enriched_restaurants(spark, folder), enriched_orders(spark, folder))


def avg_discount_by_category_day(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows and mean discount per restaurant category and order day."""
    return reports.avg_discount_by_category_day(
        enriched_restaurants(spark, folder), enriched_orders(spark, folder)
    )


def discount_null_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of joined orders without a discount per category."""
    return reports.discount_null_rate_by_category(_summary(spark, folder))


def cooking_bin_restaurant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurants and restaurants without cooking time per bin."""
    return reports.cooking_bin_restaurant_counts(enriched_restaurants(spark, folder))


def top_restaurants_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten restaurants with the most order rows."""
    return reports.top_restaurants_by_orders(
        src.read_restaurants(spark, folder), src.read_orders(spark, folder)
    )


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that reach no restaurant, per day and reason."""
    return reports.orphan_orders(landed_orders(spark, folder), src.read_restaurants(spark, folder))


def restaurants_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurants no order refers to, with category and cooking bin."""
    return reports.restaurants_without_orders(
        src.read_restaurants(spark, folder), src.read_orders(spark, folder)
    )


def daily_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows, price and discount totals per day and status."""
    return reports.daily_orders_by_status(landed_orders(spark, folder))


def normalized_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean discount per category with label variants folded together."""
    return reports.normalized_category_report(_summary(spark, folder))


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled row counts of the four source tables."""
    names = [src.ORDER_DETAIL, src.RESTAURANT_DETAIL, src.ORDER_DETAIL_CSV, src.RESTAURANT_DETAIL_CSV]
    return reports.row_count_audit({n: src.read_parquet_table(spark, folder, n) for n in names})


# -- duplicates ----------------------------------------------------------------
def order_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats, conflicting ids and NULL ids of the order table."""
    return duplicates.order_duplicate_report(src.read_orders(spark, folder))


def orders_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order rows with their number of copies."""
    return duplicates.orders_exact_dedup(src.read_orders(spark, folder))


def order_conflicting_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids seen with different content."""
    return duplicates.order_conflicting_ids(src.read_orders(spark, folder))


# -- approximate ---------------------------------------------------------------
def approx_distinct_users_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per restaurant category."""
    return approx.approx_distinct_users_by_category(
        src.read_restaurants(spark, folder), src.read_orders(spark, folder)
    )


def approx_distinct_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per order day."""
    return approx.approx_distinct_users_by_day(landed_orders(spark, folder))


def approx_discount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of discount per category."""
    return approx.approx_discount_quantiles_by_category(
        src.read_restaurants(spark, folder), landed_orders(spark, folder)
    )


# -- delivered CSV records -----------------------------------------------------
def _flagged_orders(spark: SparkSession, folder: str) -> DataFrame:
    return csv_records.flag_order_records(src.read_order_records(spark, folder))


def _flagged_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return csv_records.flag_restaurant_records(src.read_restaurant_records(spark, folder))


def order_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows of the valid delivered order records."""
    return csv_records.order_rows(_flagged_orders(spark, folder))


def restaurant_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed restaurant rows of the valid delivered restaurant records."""
    return csv_records.restaurant_rows(_flagged_restaurants(spark, folder))


def _write_quarantine(spark: SparkSession, q: DataFrame, name: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, name), unique_name("quarantine"))
    wh.overwrite(q, name)
    return wh.read(name)


def order_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid delivered order records with their first failing rule."""
    q = csv_records.quarantine(_flagged_orders(spark, folder))
    return _write_quarantine(spark, q, "order_detail_quarantine")


def restaurant_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid delivered restaurant records with their first failing rule."""
    q = csv_records.quarantine(_flagged_restaurants(spark, folder))
    return _write_quarantine(spark, q, "restaurant_detail_quarantine")


def order_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order records breaking each declared constraint."""
    return csv_records.constraint_report(_flagged_orders(spark, folder), csv_records.ORDER_RULES)


def restaurant_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered restaurant records breaking each declared constraint."""
    return csv_records.constraint_report(
        _flagged_restaurants(spark, folder), csv_records.RESTAURANT_RULES
    )


def file_resend_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order files repeating an earlier file's content."""
    return files.file_resend_detection(src.read_order_records(spark, folder))


def order_csv_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-file bulk copy of each order file into the typed order table.

    Rows of the files that load are appended to a typed table in a fresh
    warehouse; the outcome per file is returned.
    """
    shared_dir(spark)
    records = src.read_order_records(spark, folder)
    flagged = csv_records.flag_order_records(records)
    # One row per file, kept in the shared folder: it both picks the rows to
    # load and is the result, so the records are checked only once more.
    outcome = files.copy_outcome(flagged, records, F.col("reason").isNotNull()).checkpoint()
    wh = Warehouse(spark, new_work_dir(spark, "order_csv_copy"), unique_name("source"))
    wh.recreate(src.ORDER_DETAIL, schemas.ORDER_SOURCE)
    good = flagged.join(outcome.where("loaded").select("file_name"), "file_name", "left_semi")
    wh.append(good.select(*schemas.ORDER_COLUMNS), src.ORDER_DETAIL)
    return outcome


def restaurant_csv_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-file bulk copy of each restaurant file into a fresh table of its own.

    The tables are the partitions of one, by file name: ids are unique in each
    of them, and a load replaces what the file's partition held.
    """
    shared_dir(spark)
    records = src.read_restaurant_records(spark, folder)
    flagged = files.repeats_earlier_id(csv_records.flag_restaurant_records(records))
    column_fault = F.lit(False)
    for r in csv_records.RESTAURANT_RULES[:-1]:
        column_fault = column_fault | F.col(f"bad_{r}")
    outcome = files.copy_outcome(flagged, records, column_fault | F.col("repeats_id")).checkpoint()
    wh = Warehouse(spark, new_work_dir(spark, "restaurant_csv_copy"), unique_name("source"))
    good = flagged.join(outcome.where("loaded").select("file_name"), "file_name", "left_semi")
    wh.overwrite(good.select(*schemas.RESTAURANT_COLUMNS, "file_name"), src.RESTAURANT_DETAIL, ["file_name"])
    return outcome


def restaurant_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The restaurant dimension after merging the delivered records, applied twice.

    The records are logged into a dimension store over the source dimension;
    applying the same records a second time leaves the dimension unchanged.
    """
    wh = Warehouse(spark, new_work_dir(spark, "restaurant_upsert"), unique_name("dimension"))
    store = DimensionStore(wh, src.read_restaurants(spark, folder))
    records = src.read_restaurant_records(spark, folder)
    store.apply(records)
    store.apply(records)
    return store.current()


def restaurant_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of every restaurant from dimension and delivered records."""
    return dimension.restaurant_history(
        src.read_restaurants(spark, folder), restaurant_csv_load(spark, folder)
    )


def order_drop_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the delivered order files into a landed table, once per file."""
    wh = Warehouse(spark, new_work_dir(spark, "order_drops"), unique_name("drops"))
    loader = OrderDropLoader(wh)
    loader.run(src.read_order_records(spark, folder))
    return loader.landed()


# -- warehouse jobs --------------------------------------------------------------
def land_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Landed orders read back after the landing overwrite."""
    t = _target(spark, "land_orders")
    o = plan.land_orders(t, src.read_orders(spark, folder))
    return o.select(*schemas.ORDER_COLUMNS, "dt")


def land_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Landed restaurant snapshot read back."""
    t = _target(spark, "land_restaurants")
    r = plan.land_restaurants(t, src.read_restaurants(spark, folder))
    return r.select(*schemas.RESTAURANT_COLUMNS, "dt")


def landing_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land both tables, then count rows per landed table and partition."""
    t = _target(spark, "landing_refresh")
    plan.land(t, src.read_orders(spark, folder), src.read_restaurants(spark, folder))
    return plan.partition_counts(t)


def landed_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` landed restaurants by id, values untruncated."""
    t = _target(spark, "landed_preview")
    r = plan.land_restaurants(t, src.read_restaurants(spark, folder))
    return r.select(*schemas.RESTAURANT_COLUMNS, "dt").orderBy("id").limit(n)


def landed_orders_for_days(
    spark: SparkSession, folder: str, first: str = "20250301", last: str = "20250307"
) -> DataFrame:
    """Landed orders of days ``first`` to ``last``; only those partitions are read."""
    t = _target(spark, "landed_orders_for_days")
    o = plan.land_orders(t, src.read_orders(spark, folder))
    return o.where(F.col("dt").between(first, last)).select(*schemas.ORDER_COLUMNS, "dt")


def enrich_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Land restaurants, bin them and append to the enriched table; this run's rows."""
    t = _target(spark, "enrich_restaurants")
    r = plan.land_restaurants(t, src.read_restaurants(spark, folder))
    er = enrich.enrich_restaurants(r).select(*schemas.RESTAURANT_COLUMNS, "dt", "cooking_bin")
    t.warehouse.append(er, plan.ENRICHED_RESTAURANTS, ["dt"])
    return er


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Land orders, add discount_no_null and append to the enriched table; this run's rows."""
    t = _target(spark, "enrich_orders")
    o = plan.land_orders(t, src.read_orders(spark, folder))
    eo = enrich.enrich_orders(o).select(*schemas.ORDER_COLUMNS, "dt", "discount_no_null")
    t.warehouse.append(eo, plan.ENRICHED_ORDERS, ["dt"])
    return eo


def transform_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land, then enrich, append, join and export; the exported discount report."""
    t = _target(spark, "transform_refresh")
    o, r = plan.land(t, src.read_orders(spark, folder), src.read_restaurants(spark, folder))
    discount, _ = plan.transform(t, o, r, run_id=unique_name("run"))
    return discount


def full_refresh(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """``runs`` complete refreshes, then the audit of the four warehouse tables."""
    t = _target(spark, "full_refresh")
    return plan.full_refresh(t, src.read_orders(spark, folder), src.read_restaurants(spark, folder), runs)


def enriched_history_retention(spark: SparkSession, folder: str, runs: int = 3, keep: int = 1) -> DataFrame:
    """Enriched orders after ``runs`` refreshes, trimmed to what the latest ``keep`` of them wrote."""
    t = _target(spark, "enriched_history_retention")
    orders, restaurants = src.read_orders(spark, folder), src.read_restaurants(spark, folder)
    for _ in range(runs):
        plan.refresh(t, orders, restaurants)
    plan.keep_latest_copies(t, keep)
    return t.warehouse.read(plan.ENRICHED_ORDERS).select(*schemas.ORDER_COLUMNS, "dt", "discount_no_null")


def order_correction_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Landed orders after all delivered order files have corrected them."""
    t = _target(spark, "order_correction_merge")
    plan.land_orders(t, src.read_orders(spark, folder))
    merge = OrderCorrections(t.warehouse)
    merge.run(src.read_order_records(spark, folder))
    return merge.landed()


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The exported discount report after delivered files have updated the landed tables."""
    t = _target(spark, "incremental_refresh")
    plan.land(t, src.read_orders(spark, folder), src.read_restaurants(spark, folder))
    IncrementalRefresh(t).run(src.read_order_records(spark, folder), src.read_restaurant_records(spark, folder))
    return read_export(spark, t.export_path(plan.DISCOUNT_REPORT), plan.DISCOUNT_REPORT_SCHEMA)


def order_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, gaps, distinct values and quantiles of every order column per month, from stored daily profiles alone."""
    t = _target(spark, "order_column_profiles")
    landed = plan.land_orders(t, src.read_orders(spark, folder))
    t.warehouse.overwrite(profiles.daily_profiles(landed), "order_column_profiles", ["dt"])
    stored = t.warehouse.read("order_column_profiles")
    return profiles.combined(stored, F.substring("dt", 1, 6).alias("month"))


def warehouse_table_list(spark: SparkSession, folder: str) -> DataFrame:
    """Tables of a new warehouse database after one full refresh."""
    t = _target(spark, "warehouse_table_list")
    plan.full_refresh(t, src.read_orders(spark, folder), src.read_restaurants(spark, folder), 1)
    return spark.createDataFrame([(n,) for n in t.warehouse.list_tables()], "table_name string")


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the discount report as one CSV file and read it back."""
    path = new_work_dir(spark, "report_csv_export")
    export_csv(avg_discount_by_category(spark, folder), path)
    return read_export(spark, path, plan.DISCOUNT_REPORT_SCHEMA)


def late_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered order file: late, ahead and timeless valid records."""
    flagged = _flagged_orders(spark, folder)
    valid = flagged.where(F.col("reason").isNull()).select("file_name", "file_time", "order_created_timestamp")
    return reports.late_order_report(valid)


def status_transition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes of order ids across delivered order records."""
    valid = _flagged_orders(spark, folder).where(F.col("reason").isNull())
    return reports.status_transition_report(valid.select("file_name", "file_time", "record_no", "id", "status"))


def restaurant_history_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed order with the restaurant version valid at its order time."""
    history = restaurant_history_scd2(spark, folder)
    return dimension.orders_with_restaurant_version(landed_orders(spark, folder), history)


def driver_daily_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and order day: orders, completed, cancelled, restaurants served."""
    return reports.driver_daily_workload(landed_orders(spark, folder))


def repeat_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per restaurant category: customers, repeat customers and their order share."""
    return reports.repeat_customer_report(src.read_restaurants(spark, folder), src.read_orders(spark, folder))


def category_day_of_week_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows and mean discount per restaurant category and weekday."""
    return reports.category_day_of_week_report(src.read_restaurants(spark, folder), landed_orders(spark, folder))


def hourly_peak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows per restaurant and hour of day, with each restaurant's busiest hour."""
    return reports.hourly_peak_report(src.read_restaurants(spark, folder), src.read_orders(spark, folder))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each starting week order again in later weeks."""
    return reports.customer_retention_cohorts(src.read_orders(spark, folder))


def customers_also_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """For each restaurant, the five others that most of its customers also order from."""
    return suggestions.customers_also_ordered(src.read_restaurants(spark, folder), src.read_orders(spark, folder))


def nearby_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """For each restaurant, the three nearest others of the same category."""
    return suggestions.nearby_alternatives(src.read_restaurants(spark, folder))


def restaurant_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of days in which a normally busy restaurant got no orders."""
    return demand.restaurant_outages(src.read_restaurants(spark, folder), src.read_orders(spark, folder))


def order_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each restaurant's expected orders for the seven days from 25 March 2025 on, beside those that came."""
    return demand.order_demand_forecast(src.read_restaurants(spark, folder), src.read_orders(spark, folder))


def poolable_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many orders a driver could have collected together with another one nearby."""
    return pooling.poolable_orders(src.read_restaurants(spark, folder), src.read_orders(spark, folder))
