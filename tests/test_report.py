"""Monthly report tests: status ratings, recommendations, rendering and publishing."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from hearthbook.jobs.reports import publish_monthly_report
from hearthbook.operators import report
from tests.builders import AS_OF, make_ledger
from tests.compare import collect_sorted_rows


def households(spark, *spent_and_budget):
    """Build a ledger with one household per (spent, budget) pair, each with an income of 10,000."""
    tables = {"accounts": [], "categories": [], "transactions": [], "budgets": []}
    for household_id, (spent, budget) in enumerate(spent_and_budget, 1):
        food = {"household_id": household_id, "category_id": 2 * household_id}
        wages = {"household_id": household_id, "category_id": 2 * household_id + 1}
        tables["accounts"].append({"household_id": household_id})
        tables["categories"] += [
            food | {"parent_category_id": 0},
            wages | {"category_type": "income"},
        ]
        tables["transactions"] += [
            food | {"amount": spent},
            wages | {"amount": 10000, "transaction_type": "credit"},
        ]
        tables["budgets"].append(food | {"budget_amount": budget})
    return make_ledger(spark, **tables)


def test_savings_rate_bands(spark):
    ledger = households(spark, (9001, 0), (9000, 0), (8001, 0), (8000, 0))
    rates = report.executive_summary(ledger, AS_OF).filter("metric = 'Savings Rate'")
    assert [status for _, status in collect_sorted_rows(rates, "amount", "status")] == [
        "red",
        "yellow",
        "yellow",
        "green",
    ]


def test_recommendations(spark):
    ledger = households(spark, (7500, 8000), (7500, 9000), (9000, 100))
    result = report.recommendations(ledger, AS_OF)
    assert collect_sorted_rows(
        result, "household_id", "rule_no", "code", "category_name"
    ) == [
        (1, 2, "review_budgets", None),
        (2, 4, "on_track", None),
        (2, 5, "keep_saving", None),
        (3, 1, "save_more", None),
        (3, 2, "review_budgets", None),
        (3, 3, "reduce_category", "Food"),
    ]


def test_report_renders_as_single_markdown_document(spark):
    lines = report.monthly_report(households(spark, (8500, 8000)), AS_OF)
    ((document,),) = collect_sorted_rows(report.report_documents(lines), "document")
    assert [line for line in document.splitlines() if line] == [
        "# Monthly financial report: October 2025",
        "## Summary",
        "- Total Income: $10,000.00",
        "- Total Expenses: $8,500.00",
        "- Net Savings: $1,500.00 (ok)",
        "- Savings Rate: 15.0% (yellow)",
        "## Alerts",
        "- Food is $500.00 over, with $8500.00 spent",
        "## Budgets",
        "- Food: budget $8,000.00, spent $8,500.00, left $-500.00 (106.3% used)",
        "## Spending trend",
        "- 2025-10: $8,500.00 spent",
        "## Largest expenses",
        "- 10/10 N/A (Food): $8,500.00",
        "## Recommendations",
        "- Aim to save at least 20% of your income",
        "- Look over the budgets that are nearly or fully used",
        "- Cut back on Food first",
    ]


def test_rerun_overwrites_only_its_month_and_failure_preserves_output(spark, tmp_path):
    output_path = str(tmp_path)

    def read_published_expenses():
        expenses = spark.read.parquet(output_path).filter("label = 'Total Expenses'")
        return collect_sorted_rows(expenses, "report_month", "value")

    publish_monthly_report(households(spark, (1, 1)), date(2025, 9, 30), output_path)
    publish_monthly_report(households(spark, (1, 1)), AS_OF, output_path)
    ledger = households(spark, (2, 1))
    publish_monthly_report(ledger, AS_OF, output_path)
    assert read_published_expenses() == [("2025-09", 0), ("2025-10", 2)]

    error_expr = raise_error("unreadable merchant").cast("string")
    failing_ledger = ledger.with_transactions(
        ledger.transactions.repartition(2).withColumn("merchant", error_expr)
    )
    with pytest.raises(PySparkException, match="unreadable merchant"):
        publish_monthly_report(failing_ledger, AS_OF, output_path)
    assert read_published_expenses() == [("2025-09", 0), ("2025-10", 2)]
