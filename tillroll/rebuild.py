"""The whole run from headed CSV files to published reports, repeatable at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.model import build_model
from tillroll.plans.published import published_reports, report_figures, with_stored_facts
from tillroll.session import storage_dir
from tillroll.sources.headed_csv import read_headed_csv, rejected_records, stored_records
from tillroll.sources.store import (
    load_model, mark_complete, new_build_path, read_back_csv, store_model, write_csv, write_tables,
)


def rebuild_and_report(
    csv_path: str, regions: DataFrame, status_codes: DataFrame, parameters: dict[str, dict] | None = None, root: str | None = None
) -> DataFrame:
    """Stage the CSV log at ``csv_path``, store the model, and run the published reports on it.

    ``regions`` and ``status_codes`` are the lookup tables. ``parameters`` maps a report's name to its
    keyword arguments, such as ``{"top_products": {"n": 20}}``. Below ``root`` (by default in the
    session's shared folder) lie the staged log with the rejected records (``staged``), the model
    (``model``) and the reports as headed CSV files (``reports``). Each is a new complete build that
    takes the place of the one before, so a run that fails leaves the last good one in use.

    Returns every figure of the reports, see ``report_figures``.
    """
    spark = regions.sparkSession
    root = root or storage_dir(spark, "retail_rebuild", fresh=False)
    parsed = stored_records(spark, csv_path)
    log = {"invoice_lines": read_headed_csv(spark, csv_path, parsed), "rejected_records": rejected_records(spark, csv_path, parsed)}
    staged = write_tables(log, f"{root}/staged")
    # the figures of each order come from the same pass over the log as the orders
    model = with_stored_facts(build_model(spark.read.parquet(f"{staged}/invoice_lines"), regions, status_codes))
    stored_model = load_model(spark, store_model(model, f"{root}/model")).with_tables(facts=model.facts)
    reports = published_reports(stored_model, parameters)
    build = new_build_path(f"{root}/reports")
    for name, report in reports.items():
        write_csv(report, f"{build}/{name}", single_file=True)
    mark_complete(spark, build, list(reports))
    return report_figures({name: read_back_csv(spark, f"{build}/{name}", report.schema) for name, report in reports.items()})
