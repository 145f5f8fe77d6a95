"""Transaction enrichment for dashboards, and generic table preparation transforms."""

from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    month,
    struct,
    trim,
    weekofyear,
    when,
    year,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

from hearthbook.functions.dates import (
    day_name,
    day_of_week,
    month_label,
    month_name,
    quarter_label,
)
from hearthbook.functions.parsing import parse_as
from hearthbook.ledger import Ledger
from hearthbook.operators.categories import with_parent_name
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.sizes import is_broadcastable
from hearthbook.schema import DATE, TEXT
from hearthbook.sources.tables import create_literal_df

_DATE_REPORT_SCHEMA = (
    "column_name string, value_count bigint, failed_count bigint, converted boolean, "
    "min_date date, max_date date"
)


class DateCoercionResult(NamedTuple):
    """The table after date coercion, and a report with one row per candidate column."""

    table: DataFrame
    report: DataFrame


def enriched_transactions(
    ledger: Ledger, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Add category, account and calendar columns to transactions in the inclusive date range.

    Transactions without a matching category or account are dropped.
    """
    category_cols = [
        "category_name",
        "category_type",
        "is_essential",
        "parent_category",
    ]
    account_cols = ["account_name", "account_type"]
    # Columns whose values repeat across adjacent rows compress best when kept contiguous.
    repetitive_cols = ["household_id", "account_id", "category_id", "transaction_type"]
    transactions = ledger.transactions_between(start_date, end_date).select(
        "transaction_id",
        "transaction_date",
        "amount",
        *repetitive_cols,
        "description",
        "merchant",
    )
    categories = with_parent_name(ledger.categories).select(
        "category_id", *category_cols
    )
    accounts = ledger.accounts.select("account_id", *account_cols)
    return _with_category_and_account(transactions, categories, accounts).select(
        "transaction_id",
        "household_id",
        "transaction_date",
        "amount",
        "description",
        "merchant",
        "transaction_type",
        *category_cols,
        *account_cols,
        year("transaction_date").alias("year"),
        month("transaction_date").alias("month"),
        day_of_week("transaction_date").alias("day_of_week"),
        day_name("transaction_date").alias("day_name"),
        month_name("transaction_date").alias("month_name"),
    )


def dashboard_transactions(ledger: Ledger) -> DataFrame:
    """Build the main dashboard dataset: all enriched transactions, prepared for charting."""
    typed_df = coerce_date_columns(enriched_transactions(ledger)).table
    return round_measures(add_period_columns(typed_df))


def add_period_columns(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add ``year_month``, ``quarter`` and ISO ``week`` columns if ``date_col`` exists."""
    if date_col not in df.columns:
        return df
    return df.withColumns(
        {
            "year_month": month_label(date_col),
            "quarter": quarter_label(date_col),
            "week": weekofyear(date_col),
        }
    )


def round_measures(
    df: DataFrame, scale: int = 2, exclude: Collection[str] = ()
) -> DataFrame:
    """Round every column that can hold more than ``scale`` decimals, except those in ``exclude``.

    Integer columns, such as ids and date parts, are left unchanged.
    """

    def needs_rounding(data_type: DataType) -> bool:
        if isinstance(data_type, DecimalType):
            return data_type.scale > scale
        return isinstance(data_type, (FloatType, DoubleType))

    measure_cols = [
        f.name
        for f in df.schema
        if needs_rounding(f.dataType) and f.name not in exclude
    ]
    return df.withColumns({name: F.round(name, scale) for name in measure_cols})


def coerce_date_columns(df: DataFrame) -> DateCoercionResult:
    """Cast each string column with "date" in its name to a date, if all its values parse.

    Null and blank values count as missing. If any other value is not a valid ``yyyy-MM-dd`` date,
    the column stays a string to avoid silent data loss. All columns are validated in one pass.
    """
    candidate_cols = [
        f.name for f in df.schema if f.dataType == TEXT and "date" in f.name.lower()
    ]
    if not candidate_cols:
        return DateCoercionResult(
            df, create_literal_df(df.sparkSession, [], _DATE_REPORT_SCHEMA)
        )
    column_stats = array([_date_column_stats(name) for name in candidate_cols]).alias(
        "findings"
    )
    report = checkpoint(df.agg(column_stats).select(inline("findings")))
    convertible_cols = [
        row["column_name"] for row in report.filter("converted").collect()
    ]
    coerced_df = df.withColumns(
        {name: parse_as(col(name), DATE) for name in convertible_cols}
    )
    return DateCoercionResult(coerced_df, report)


def _with_category_and_account(
    transactions: DataFrame, categories: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join categories and accounts to the wide ``transactions`` table, shuffling it at most once.

    If neither lookup table can be broadcast, both are first joined to the distinct key pairs in
    ``transactions``.
    """
    join_keys = ["category_id", "account_id"]
    cluster_cols = ["merchant", "description", *join_keys]
    wide_join = partial(
        lookup_join,
        spread_by="transaction_id",
        census=transactions,
        cluster_by=cluster_cols,
    )
    if is_broadcastable(categories) or is_broadcastable(accounts):
        return wide_join(
            wide_join(transactions, categories, ["category_id"]),
            accounts,
            ["account_id"],
        )
    key_pairs = checkpoint(transactions.select(join_keys).dropna().distinct())
    category_lookup = lookup_join(
        key_pairs, categories, ["category_id"], spread_by="account_id"
    )
    combined_lookup = lookup_join(
        category_lookup,
        accounts,
        ["account_id"],
        spread_by="category_id",
        census=key_pairs,
    )
    return wide_join(transactions, combined_lookup, join_keys)


def _date_column_stats(col_name: str) -> Column:
    """Build the aggregate expression for one column's row in the date coercion report."""
    parsed_date = parse_as(col(col_name), DATE)
    value_count = count_if(trim(col_name) != "")
    failed_count = value_count - count(parsed_date)
    return struct(
        lit(col_name).alias("column_name"),
        value_count.alias("value_count"),
        failed_count.alias("failed_count"),
        (failed_count == 0).alias("converted"),
        when(failed_count == 0, F.min(parsed_date)).alias("min_date"),
        when(failed_count == 0, F.max(parsed_date)).alias("max_date"),
    )
