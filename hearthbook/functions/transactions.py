"""Column expressions for a transaction's direction, month and category type."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from hearthbook.functions.dates import truncate_to_month


def is_debit() -> Column:
    """Check whether the transaction is a debit (spending)."""
    return col("transaction_type") == "debit"


def is_credit() -> Column:
    """Check whether the transaction is a credit (an inflow to the account)."""
    return col("transaction_type") == "credit"


def in_income_category() -> Column:
    """Check whether the category type is income, regardless of the transaction type."""
    return col("category_type") == "income"


def in_expense_category() -> Column:
    """Check whether the category type is expense."""
    return col("category_type") == "expense"


def signed_amount() -> Column:
    """Return the amount for credits, and the negated amount for any other or null type."""
    return when(is_credit(), col("amount")).otherwise(-col("amount"))


def transaction_month() -> Column:
    """Return the first day of the transaction's month, aliased as ``month``."""
    return truncate_to_month("transaction_date").alias("month")
