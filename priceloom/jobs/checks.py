"""Run post-load data quality checks on a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.jobs.warehouse import open_warehouse
from priceloom.plans.quality import Thresholds, check_results
from priceloom.storage.tables import TableStore

CHECK_RESULTS = "check_results"


def check_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    results_dir: str,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Publish and return the result of each check for every market.

    Failed checks are reported as rows and do not raise. A missing warehouse or table raises `NotPublishedError`.
    """
    results = check_results(open_warehouse(spark, warehouse_dir).read, limits)
    return TableStore(spark, results_dir).replace(CHECK_RESULTS, results)
