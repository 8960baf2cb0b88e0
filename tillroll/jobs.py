"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

A source folder holds ``invoice_lines.parquet`` (the raw sales log), ``country_regions.parquet``,
``status_codes.parquet`` and ``csv_extracts.parquet``. Report jobs build the model lazily
from the raw log, so one plan runs from the Parquet scan to the report; jobs that store
tables write below the session's checkpoint folder (see ``tillroll.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.model import Model, build_model
from tillroll.sources import tables as src


def typed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.read_typed_lines(spark, source_dir)


def model_from_source(spark: SparkSession, source_dir: str) -> Model:
    """The lazy model over the raw log and the two lookup tables of ``source_dir``."""
    return build_model(
        typed_lines(spark, source_dir),
        src.read_regions(spark, source_dir),
        src.read_status_codes(spark, source_dir),
    )


# ---- model tables -------------------------------------------------------------------------


def products_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_from_source(spark, source_dir).products


def customers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_from_source(spark, source_dir).customers


def orders_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_from_source(spark, source_dir).orders


def order_lines_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_from_source(spark, source_dir).order_lines


def excluded_lines_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_from_source(spark, source_dir).excluded_lines


# ---- trends -------------------------------------------------------------------------------


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.trend import monthly_trend as report

    return report(model_from_source(spark, source_dir))


def quarterly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.trend import quarterly_trend as report

    return report(model_from_source(spark, source_dir))


def daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.trend import daily_trend as report

    return report(model_from_source(spark, source_dir))


def period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.trend import period_comparison as report

    typed = typed_lines(spark, source_dir)
    m = build_model(typed, src.read_regions(spark, source_dir), src.read_status_codes(spark, source_dir))
    return report(m, typed)


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.trend import rolling_7day_revenue as report

    return report(model_from_source(spark, source_dir))


def basket_size_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.trend import basket_size_profile as report

    return report(model_from_source(spark, source_dir))


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.trend import weekday_hour_profile as report

    return report(model_from_source(spark, source_dir))


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.trend import headline_kpis as report

    return report(model_from_source(spark, source_dir))


def monthly_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.closing import monthly_close_restatement as report

    return report(typed_lines(spark, source_dir))


def cancellation_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.trend import cancellation_monthly_trend as report

    return report(model_from_source(spark, source_dir))


# ---- products -----------------------------------------------------------------------------


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.products import top_products as report

    return report(model_from_source(spark, source_dir))


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.products import bottom_products as report

    return report(model_from_source(spark, source_dir))


def top_product_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.products import top_product_quarters as report

    return report(model_from_source(spark, source_dir))


def product_quarter_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.products import product_quarter_matrix as report

    return report(model_from_source(spark, source_dir))


def product_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.products import product_seasonality as report

    return report(model_from_source(spark, source_dir))


def product_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.products import product_monthly_sales as report

    return report(model_from_source(spark, source_dir))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.products import product_price_history as report

    return report(model_from_source(spark, source_dir))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.products import product_abc_classes as report

    return report(model_from_source(spark, source_dir))


def product_description_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.products import product_description_variants as report

    typed = typed_lines(spark, source_dir)
    m = build_model(typed, src.read_regions(spark, source_dir), src.read_status_codes(spark, source_dir))
    return report(typed, m)


def region_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.products import region_top_products as report

    return report(model_from_source(spark, source_dir))


# ---- cancellations and reversals ----------------------------------------------------------


def cancellation_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.cancellations import cancellation_rates as report

    return report(model_from_source(spark, source_dir))


def cancellation_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.cancellations import cancellation_lift as report

    return report(model_from_source(spark, source_dir))


def same_day_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.reversals import same_day_reversals as report

    return report(model_from_source(spark, source_dir))


def product_return_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.returns import product_return_reasons as report

    return report(model_from_source(spark, source_dir))


def net_sales_after_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.net_sales import net_sales_after_returns as report

    return report(model_from_source(spark, source_dir))


def top_products_without_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.reversals import top_products_without_reversals as report

    return report(model_from_source(spark, source_dir))


def bulk_order_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.reversals import bulk_order_outliers as report

    return report(model_from_source(spark, source_dir))


# ---- regions ------------------------------------------------------------------------------


def region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.regions import region_revenue as report

    return report(model_from_source(spark, source_dir))


def non_home_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.regions import non_home_region_revenue as report

    return report(model_from_source(spark, source_dir))


def region_top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.regions import region_top_countries as report

    return report(model_from_source(spark, source_dir))


def country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.regions import country_revenue as report

    return report(model_from_source(spark, source_dir))


def region_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.regions import region_monthly_trend as report

    return report(model_from_source(spark, source_dir))


def country_cancellation_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.regions import country_cancellation_rates as report

    return report(model_from_source(spark, source_dir))


# ---- customers ----------------------------------------------------------------------------


def customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import customer_value as report

    return report(model_from_source(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected orders and spend per customer; the method's backtest is stored beside the model builds."""
    from tillroll.plans.lifetime import customer_lifetime_value as report
    from tillroll.plans.lifetime import lifetime_value_backtest
    from tillroll.session import storage_dir, stored
    from tillroll.sources.store import write_tables

    m = model_from_source(spark, source_dir)
    m = m.with_tables(facts=stored(m.order_facts(), "order_facts"))
    write_tables({"backtest": lifetime_value_backtest(m)}, storage_dir(spark, "lifetime_value", fresh=False))
    return report(m)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import customer_segments as report

    return report(model_from_source(spark, source_dir))


def segment_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import segment_shares as report

    return report(model_from_source(spark, source_dir))


def guest_vs_registered(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import guest_vs_registered as report

    return report(model_from_source(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import top_customers as report

    return report(model_from_source(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import customer_rfm_scores as report

    return report(model_from_source(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import customer_cohort_retention as report

    return report(model_from_source(spark, source_dir))


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import repeat_purchase_interval as report

    return report(model_from_source(spark, source_dir))


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import new_vs_returning_monthly as report

    return report(model_from_source(spark, source_dir))


def customer_country_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import customer_country_conflicts as report

    typed = typed_lines(spark, source_dir)
    m = build_model(typed, src.read_regions(spark, source_dir), src.read_status_codes(spark, source_dir))
    return report(typed, m)


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import approx_monthly_distinct_customers as report

    return report(model_from_source(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.customers import approx_order_value_quantiles as report

    return report(model_from_source(spark, source_dir))


# ---- quality and audits -------------------------------------------------------------------


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.quality import dataset_profile as report

    return report(typed_lines(spark, source_dir))


def cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.quality import cleaning_summary as report

    return report(typed_lines(spark, source_dir))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a model build and check its tables, so that the log is read once for each of them."""
    from tillroll.plans.quality import check_constraints as report
    from tillroll.session import storage_dir
    from tillroll.sources.store import load_model, store_model

    build = store_model(model_from_source(spark, source_dir), storage_dir(spark, "checked_model", fresh=False))
    return report(load_model(spark, build))


def duplicate_line_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.quality import duplicate_line_audit as report

    return report(src.read_raw_lines(spark, source_dir))


def late_arrival_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.quality import late_arrival_audit as report

    return report(typed_lines(spark, source_dir))


def invoice_time_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.quality import invoice_time_spread as report

    return report(typed_lines(spark, source_dir))


# ---- causes and habits --------------------------------------------------------------------


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.drivers import revenue_change_drivers as report

    return report(model_from_source(spark, source_dir))


def cancellation_root_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.drivers import cancellation_root_causes as report

    return report(model_from_source(spark, source_dir))


def replenishment_reminders(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.habits import replenishment_reminders as report

    return report(model_from_source(spark, source_dir))


def first_order_products(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.habits import first_order_products as report

    return report(model_from_source(spark, source_dir))


# ---- CSV extracts -------------------------------------------------------------------------


def extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll import schema

    return spark.read.schema(schema.EXTRACT_LINES).parquet(src.table_path(source_dir, "csv_extracts"))


def parse_csv_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.sources.extracts import parse_extracts

    return parse_extracts(extract_lines(spark, source_dir))


def quarantine_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined extract lines, stored in their own table below the checkpoint folder."""
    from tillroll.session import storage_dir
    from tillroll.sources.extracts import quarantine_extracts

    path = storage_dir(spark, "quarantine_csv_lines")
    quarantine_extracts(extract_lines(spark, source_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---- stored outputs -----------------------------------------------------------------------


def stage_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the raw log and store it as the latest staged log; returns the stored rows.

    Readers find it with ``store.latest_build`` and see the earlier one until this one is whole.
    """
    from tillroll.session import storage_dir
    from tillroll.sources.store import write_tables

    root = storage_dir(spark, "staged_invoice_lines", fresh=False)
    build = write_tables({"invoice_lines": typed_lines(spark, source_dir)}, root)
    return spark.read.parquet(f"{build}/invoice_lines")


def build_retail_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the typed log, rebuild and store the seven model tables, report their row counts.

    Tables are written into a new build folder and a completion marker is written last, so
    a failed run never leaves a half-written model where readers look.
    """
    from tillroll.plans.quality import table_counts
    from tillroll.session import storage_dir
    from tillroll.sources.store import latest_build, load_model, store_model

    root = storage_dir(spark, "retail_model", fresh=False)
    staged = stage_invoice_lines(spark, source_dir)
    m = build_model(staged, src.read_regions(spark, source_dir), src.read_status_codes(spark, source_dir))
    store_model(m, root)
    return table_counts(load_model(spark, latest_build(spark, root)))


def cleaned_transactions_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write accepted lines with revenue and status as a headed CSV extract; returns it read back."""
    from tillroll import schema as sch
    from tillroll.operators.model import cleaned_transactions
    from tillroll.session import storage_dir
    from tillroll.sources.store import mark_complete, new_build_path, read_back_csv, write_csv

    build = new_build_path(storage_dir(spark, "cleaned_transactions", fresh=False))
    flat = cleaned_transactions(typed_lines(spark, source_dir))
    write_csv(flat, f"{build}/cleaned_transactions")
    mark_complete(spark, build, ["cleaned_transactions"])
    return read_back_csv(spark, f"{build}/cleaned_transactions", sch.CLEANED_TRANSACTIONS)


def export_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the six published reports as headed CSV files; one row per report with its row count."""
    from functools import reduce

    from pyspark.sql import functions as F

    from tillroll.plans import customers, products, regions, trend
    from tillroll.plans.cancellations import cancellation_rates
    from tillroll.plans.published import with_stored_facts
    from tillroll.session import storage_dir
    from tillroll.sources.store import mark_complete, new_build_path, read_back_csv, write_csv

    m = with_stored_facts(model_from_source(spark, source_dir))
    reports = {
        "monthly_trend": trend.monthly_trend(m),
        "top_products": products.top_products(m),
        "cancellation_rates": cancellation_rates(m),
        "region_revenue": regions.region_revenue(m),
        "customer_segments": customers.customer_segments(m),
        "guest_vs_registered": customers.guest_vs_registered(m),
    }
    build = new_build_path(storage_dir(spark, "reports", fresh=False))
    counts = []
    for name, df in reports.items():
        path = f"{build}/{name}"
        # Reports are aggregated, bounded tables: one ordered CSV file each.
        write_csv(df, path, single_file=True)
        written = read_back_csv(spark, path, df.schema)
        counts.append(written.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(name).alias("report_name"), "n_rows"
        ))
    mark_complete(spark, build, list(reports))
    return reduce(DataFrame.unionByName, counts)


def ad_hoc_model_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the starter analyst query against the model tables registered by name."""
    from tillroll.plans.adhoc import REVENUE_BY_STATUS_AND_REGION, query_model

    return query_model(model_from_source(spark, source_dir), REVENUE_BY_STATUS_AND_REGION)


# ---- baskets ------------------------------------------------------------------------------


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.baskets import product_pair_affinity as report

    return report(model_from_source(spark, source_dir))


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.baskets import frequent_itemsets as report

    return report(model_from_source(spark, source_dir))


def basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.baskets import basket_rules as report

    return report(model_from_source(spark, source_dir))


def stratified_invoice_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """All raw lines of 20 seeded-random invoices per month, for manual review."""
    from tillroll.plans.sampling import stratified_invoice_sample as report

    return report(typed_lines(spark, source_dir))


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered buyers in four k-means segments of recency, frequency and spend."""
    from tillroll.plans.clusters import customer_kmeans_segments as report

    return report(model_from_source(spark, source_dir))
