"""Publish the standard reports and the monthly report."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_first

from hearthbook.jobs.datasets import Dataset, publish
from hearthbook.ledger import Ledger
from hearthbook.operators.anomalies import zscore_anomalies
from hearthbook.operators.budgets import budget_variance
from hearthbook.operators.cashflow import savings_rate
from hearthbook.operators.merchants import top_merchants
from hearthbook.operators.report import monthly_report
from hearthbook.operators.spending import monthly_spending_trend
from hearthbook.session import run_concurrently
from hearthbook.sources.folders import HadoopDirectory


def standard_reports(ledger: Ledger, as_of: date) -> list[Dataset]:
    """Return the definitions of the five reports produced for every household."""
    return [
        Dataset(
            "monthly_spending_trend",
            partial(monthly_spending_trend, ledger),
            "monthly_spend",
            [desc("month"), desc("monthly_spend"), "category_name"],
        ),
        Dataset(
            "budget_variance",
            partial(budget_variance, ledger, as_of),
            "actual_spend",
            [desc_nulls_first("pct_used"), "budget_id"],
        ),
        Dataset(
            "top_merchants", partial(top_merchants, ledger), "total_spent", ["position"]
        ),
        Dataset(
            "zscore_anomalies",
            partial(zscore_anomalies, ledger),
            "amount",
            [F.abs("z_score").desc(), "transaction_id"],
        ),
        Dataset(
            "savings_rate",
            partial(savings_rate, ledger),
            "net_savings",
            [desc("month")],
        ),
    ]


def run_standard_reports(ledger: Ledger, as_of: date, output: str) -> DataFrame:
    """Write each standard report as a table under ``output`` and return its control totals.

    The reports reflect a single ledger snapshot and are published only after all five are written.
    """
    spark = ledger.spark
    reports = standard_reports(ledger, as_of)
    with HadoopDirectory(spark, output).publishing() as staging:
        schemas = run_concurrently(spark, lambda report: report.write(staging), reports)
    control_totals = [
        report.control_figures(spark, output, schema)
        for report, schema in zip(reports, schemas, strict=True)
    ]
    return reduce(DataFrame.unionByName, control_totals).withColumnRenamed(
        "dataset", "report"
    )


def publish_monthly_report(ledger: Ledger, as_of: date, output: str) -> DataFrame:
    """Publish all households' reports to ``output/report_month=yyyy-MM`` and return the lines.

    Each household's lines are colocated and sorted by section and line number. Other months'
    partitions are unchanged, and on failure this month's previous report is preserved.
    """
    lines = (
        monthly_report(ledger, as_of)
        .repartition("household_id")
        .sortWithinPartitions("household_id", "section_no", "line_no")
    )
    return publish(lines, output, f"report_month={as_of:%Y-%m}")
