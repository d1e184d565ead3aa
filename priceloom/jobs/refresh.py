"""End-to-end refresh pipeline: land, load, build, check, report and export."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from priceloom import files
from priceloom.jobs.checks import check_warehouse
from priceloom.jobs.export import export_extracts
from priceloom.jobs.landing import land_responses, read_raw_feeds
from priceloom.jobs.report import write_report
from priceloom.jobs.warehouse import build_warehouse
from priceloom.plans.quality import Thresholds
from priceloom.rules import MARKET
from priceloom.session import run_concurrently

SUMMARY_FINDINGS = (
    "latest_month",
    "headline_yoy_pct",
    "hottest_division",
    "highest_state",
    "ron97_rm",
    "r",
    "n_pairs",
)


@dataclass(frozen=True)
class Folders:
    """Output directories for the stages of a refresh."""

    landing: str
    warehouse: str
    checks: str
    report: str
    extracts: str

    @classmethod
    def below(cls, root: str) -> "Folders":
        """Return a layout with one subdirectory of `root` per stage."""
        return cls(*(files.join(root, stage.name) for stage in fields(cls)))


def refresh(
    responses: DataFrame,
    divisions: DataFrame,
    folders: Folders,
    thresholds: Thresholds = Thresholds(),
    load_id: str | None = None,
) -> DataFrame:
    """Run all stages from the source responses and return each market's main findings and failed check count.

    Every stage publishes atomically, so the refresh is safe to rerun after any interruption. Failed feeds
    and failed checks do not block the rest of the pipeline. `load_id` is passed to `build_warehouse`.
    """
    spark = responses.sparkSession
    land_responses(responses, folders.landing)
    build_warehouse(
        read_raw_feeds(spark, folders.landing), divisions, folders.warehouse, load_id
    )
    check_results, findings, _ = run_concurrently(
        spark,
        lambda: check_warehouse(spark, folders.warehouse, folders.checks, thresholds),
        lambda: write_report(spark, folders.warehouse, folders.report),
        lambda: export_extracts(spark, folders.warehouse, folders.extracts),
    )
    failure_counts = check_results.groupBy(MARKET).agg(
        count_if(~col("passed")).alias("checks_failed")
    )
    return failure_counts.join(findings, MARKET, "left").select(
        MARKET, *SUMMARY_FINDINGS, "checks_failed"
    )
