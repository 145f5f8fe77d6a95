"""Linear trend forecasts of spending per category, and backtests of their accuracy."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    lit,
    sequence,
    zeroifnull,
)

from hearthbook.functions.dates import (
    month_end,
    truncate_to_month,
    month_start,
    calendar_months_between,
)
from hearthbook.functions.money import mean, sum_or_zero
from hearthbook.functions.transactions import is_debit
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import with_category


def spending_forecast(ledger: Ledger, as_of: date, horizon: int = 3) -> DataFrame:
    """Forecast spending per category for ``horizon`` months, starting with the month of ``as_of``.

    The trend is a least-squares fit over the complete months since the category's first debit; at
    least two are required. Months without debits count as 0 and add nothing to the two sums that
    determine the fit, so a single aggregation is enough and no gap filling is needed.
    """
    return _compute_forecast(ledger, as_of, horizon).drop("monthly_mean")


def forecast_backtest(ledger: Ledger, as_of: date, horizon: int = 3) -> DataFrame:
    """Backtest ``spending_forecast`` on each household's last ``horizon`` complete months.

    ``trend_error`` is the mean absolute error per category and month. ``flat_error`` is the same
    metric for a baseline that predicts each category's monthly mean. If the baseline error is
    lower, the trends are fitting noise.
    """
    actuals = (
        ledger.transactions_in_complete_months(as_of, horizon)
        .filter(is_debit())
        .groupBy(
            "category_id", truncate_to_month("transaction_date").alias("forecast_month")
        )
        .agg(F.sum("amount").alias("actual"))
    )

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - zeroifnull("actual")))

    return (
        _compute_forecast(ledger, month_start(as_of, -horizon), horizon)
        .join(actuals, ["category_id", "forecast_month"], "left")
        .groupBy("household_id")
        .agg(
            count("*").alias("forecast_count"),
            sum_or_zero("actual").alias("actual_spend"),
            mean_absolute_error("forecast").alias("trend_error"),
            mean_absolute_error("monthly_mean").alias("flat_error"),
        )
    )


def _compute_forecast(ledger: Ledger, as_of: date, horizon: int) -> DataFrame:
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, not {horizon}")
    first_month = lit(month_start(as_of))
    months_ago = calendar_months_between("transaction_date", first_month)
    n = col("months_used").cast("long")
    total_spent = col("spent")
    slope = (
        (total_spent * (n + 1) - 2 * col("aged")).cast("double") * 6 / (n * (n * n - 1))
    )
    trends = (
        ledger.transactions_between(None, month_end(as_of, -1))
        .filter(is_debit())
        .groupBy("category_id")
        .agg(
            F.max(months_ago).alias("months_used"),
            F.sum("amount").alias("spent"),
            F.sum(col("amount") * months_ago).alias("aged"),
        )
        .filter(n >= 2)
        .withColumn("slope", slope)
    )
    months_from_midpoint = (n + 1) / 2 + col("ahead")
    return (
        with_category(trends, ledger.categories, "household_id", "category_name")
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon - 1))))
        .select(
            "category_id",
            "household_id",
            "category_name",
            add_months(first_month, "ahead").alias("forecast_month"),
            "months_used",
            "slope",
            (mean(total_spent, n) + col("slope") * months_from_midpoint).alias(
                "forecast"
            ),
            mean(total_spent, n).alias("monthly_mean"),
        )
    )
