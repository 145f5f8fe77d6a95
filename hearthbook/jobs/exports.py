"""Export the datasets consumed by dashboards."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_first, lit

from hearthbook.jobs.datasets import Dataset, publish
from hearthbook.ledger import Ledger
from hearthbook.operators.budgets import budget_performance
from hearthbook.operators.cashflow import monthly_summary_pivot
from hearthbook.operators.enrichment import (
    dashboard_transactions,
    enriched_transactions,
)
from hearthbook.operators.goals import goal_progress
from hearthbook.operators.merchants import merchant_analysis
from hearthbook.operators.spending import category_spending
from hearthbook.session import run_concurrently
from hearthbook.sources.folders import STAGING_DIR, HadoopDirectory
from hearthbook.sources.tables import create_literal_df

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = (
    "dataset string, status string, row_count bigint, total decimal(22,2), error string"
)


def dashboard_datasets(ledger: Ledger, as_of: date) -> list[Dataset]:
    """Return the six datasets in a full export."""
    return [
        Dataset(
            "dashboard_transactions",
            partial(dashboard_transactions, ledger),
            "amount",
            [desc("transaction_date"), "transaction_id"],
        ),
        Dataset(
            "budget_performance",
            partial(budget_performance, ledger, as_of),
            "actual_spend",
            [desc("actual_spend"), "budget_id"],
        ),
        Dataset(
            "monthly_summary_pivot",
            partial(monthly_summary_pivot, ledger),
            "savings",
            ["month"],
        ),
        Dataset(
            "category_spending",
            partial(category_spending, ledger),
            "total_spend",
            [desc("month"), desc("total_spend"), "category_name", "parent_category"],
        ),
        Dataset(
            "merchant_analysis",
            partial(merchant_analysis, ledger),
            "total_spent",
            [desc("total_spent"), "merchant"],
        ),
        Dataset(
            "goal_progress",
            partial(goal_progress, ledger, as_of),
            "target_amount",
            [asc_nulls_last("priority"), desc_nulls_first("pct_complete"), "goal_id"],
        ),
    ]


def core_datasets(ledger: Ledger, as_of: date) -> list[Dataset]:
    """Return the three datasets a dashboard requires. Transactions omit the period labels."""
    transactions, budgets, monthly_summary, *_ = dashboard_datasets(ledger, as_of)
    return [
        replace(
            transactions,
            name="transactions",
            build=partial(enriched_transactions, ledger),
        ),
        budgets,
        replace(monthly_summary, name="monthly_summary"),
    ]


def export_dashboard(
    ledger: Ledger,
    as_of: date,
    output: str,
    file_format: str = "parquet",
    fallback: str | None = None,
) -> DataFrame:
    """Write the dashboard datasets under ``output`` and return the manifest.

    If ``output`` cannot be created and a ``fallback`` directory is given, the core datasets are
    written there as CSV instead.
    """
    try:
        HadoopDirectory(ledger.spark, output).create(STAGING_DIR)
    except OSError as error:
        if fallback is None:
            raise
        log.warning(
            "Cannot export to %s (%s); writing CSV to %s", output, error, fallback
        )
        return export_core_csv(ledger, as_of, fallback)
    return export_datasets(
        ledger.spark, dashboard_datasets(ledger, as_of), output, file_format
    )


def export_core_csv(ledger: Ledger, as_of: date, output: str) -> DataFrame:
    """Write the core datasets under ``output`` as CSV and return the manifest."""
    return export_datasets(ledger.spark, core_datasets(ledger, as_of), output, "csv")


def export_csv(df: DataFrame, name: str, output: str) -> DataFrame:
    """Write ``df`` as CSV to ``output/name`` and read it back."""
    return publish(df, output, name, "csv")


def export_datasets(
    spark: SparkSession, datasets: Sequence[Dataset], output: str, file_format: str
) -> DataFrame:
    """Publish each dataset independently and return a manifest with one row per dataset.

    A failed dataset gets the status ``failed`` and an ``error`` instead of control totals.
    Its previous output is preserved, and the other datasets are still written.
    """
    planning_lock = Lock()

    def build_with_lock(dataset: Dataset) -> DataFrame:
        # Build plans serially so that each reuses the table sizes computed by earlier ones.
        with planning_lock:
            return dataset.build()

    def export_dataset(dataset: Dataset) -> DataFrame:
        # Text formats are untyped, so read them back to get the totals that consumers will see.
        observation = None if file_format in ("csv", "json") else Observation()
        synchronized_dataset = replace(dataset, build=partial(build_with_lock, dataset))
        try:
            with HadoopDirectory(spark, output).publishing() as staging_dir:
                schema = synchronized_dataset.write(
                    staging_dir, file_format, observation
                )
        except Exception as error:
            log.exception("Could not export %s", dataset.name)
            failure_row = (
                dataset.name,
                "failed",
                None,
                None,
                f"{type(error).__name__}: {error}",
            )
            return create_literal_df(spark, [failure_row], _MANIFEST_SCHEMA)
        return dataset.control_figures(
            spark, output, schema, file_format, observation
        ).select(
            "dataset",
            lit("ok").alias("status"),
            "row_count",
            "total",
            lit(None).cast("string").alias("error"),
        )

    # The largest dataset is listed first. Start it last so the others release shuffle data early.
    manifest_dfs = run_concurrently(spark, export_dataset, datasets[::-1])
    return reduce(DataFrame.unionByName, reversed(manifest_dfs))
