"""Helpers that prevent name collisions between input columns and an operator's working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)


def deduplicate_columns(rows: DataFrame) -> DataFrame:
    """Keep one column per case-insensitive name, preferring the lowercase one, then the first."""
    selected = {}
    for position, name in sorted(
        enumerate(rows.columns), key=lambda c: c[1] != c[1].lower()
    ):
        selected.setdefault(name.lower(), (position, name))
    positional_df = rows.toDF(
        *[f"_{position}" for position in range(len(rows.columns))]
    )
    return positional_df.select(
        [col(f"_{i}").alias(name) for i, name in sorted(selected.values())]
    )


def nest_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``working_cols`` at the top level."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return deduplicate_columns(rows).select(struct("*").alias("row"), *aliased_cols)


def unnest_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        *[column.alias(name) for name, column in result_cols.items()],
    )


def unnest_with_result(rows: DataFrame, result: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the fields of the ``result`` struct."""
    result_df = rows.withColumn("result", result)
    fields = result_df.schema["result"].dataType.names
    return unnest_columns(result_df, **{name: col("result")[name] for name in fields})


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def content_hash(content: Column) -> Column:
    """Return a 128-bit hash of ``content``; collisions are negligible for trillions of values."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def document_key() -> Column:
    """Return a non-null join key that rows share only if both their id and text are equal.

    Duplicate texts with different ids get different keys, which avoids partition skew. Joins on
    this key have no aggregate on either side, so Spark's own skew-join handling can split large
    groups of identical rows.
    """
    prefix = concat(coalesce(col("doc_id").cast("string"), lit("")), lit(":"))
    return content_hash(concat(prefix.cast("binary"), text_bytes()))
