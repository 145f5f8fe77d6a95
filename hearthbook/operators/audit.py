"""Data quality checks for the ledger's schema constraints, which file storage cannot enforce."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from hearthbook.ledger import Ledger
from hearthbook.plans.joins import lookup_join
from hearthbook.schema import LEDGER_TABLES, Field, Table
from hearthbook.sources.tables import create_literal_df

_RULE_COLUMNS = ["table_name", "column_name", "rule"]
_TABLES_BY_NAME = {table.name: table for table in LEDGER_TABLES}


def constraint_violations(ledger: Ledger) -> DataFrame:
    """Return one row per violation, with ``table_name``, ``column_name``, ``rule`` and ``row_key``.

    A non-null foreign key is ``dangling`` unless it references a row in the same household. Each
    duplicate key is reported once.
    """
    violation_dfs = []
    for table in LEDGER_TABLES:
        violation_dfs += [
            _find_invalid_values(ledger, table),
            _find_duplicate_keys(ledger, table),
        ]
        violation_dfs += [
            _find_dangling_references(ledger, table, field)
            for field in table.fields
            if field.references
        ]
    return reduce(DataFrame.unionByName, violation_dfs)


def ledger_audit(ledger: Ledger) -> DataFrame:
    """Return every declared rule with its ``violations`` count and lowest violating key."""
    rules = []
    for table in LEDGER_TABLES:
        rules.append((table.name, table.key, "duplicate_key"))
        for field in table.fields:
            rules += [
                (table.name, field.name, name) for name, _ in _iter_value_rules(field)
            ]
            if field.references:
                rules.append((table.name, field.name, "dangling"))
    rules_df = create_literal_df(
        ledger.spark, rules, ", ".join(f"{name} string" for name in _RULE_COLUMNS)
    )
    violation_counts = (
        constraint_violations(ledger)
        .groupBy(_RULE_COLUMNS)
        .agg(count("*").alias("violations"), F.min("row_key").alias("example_key"))
    )
    return rules_df.join(violation_counts, _RULE_COLUMNS, "left").fillna(
        {"violations": 0}
    )


def _iter_value_rules(field: Field) -> Iterator[tuple[str, Column]]:
    """Yield the name and violation condition of each value-level rule on ``field``."""
    value = col(field.name)
    if field.required:
        yield "missing", value.isNull()
    if field.allowed:
        yield "not_allowed", ~value.isin(*field.allowed)
    if field.max_length is not None:
        yield "too_long", length(value) > field.max_length
    if field.between is not None:
        yield "out_of_range", ~value.between(*field.between)


def _rule(table: Table, column: str, rule: str) -> list[Column]:
    return [
        lit(v).alias(name)
        for name, v in zip(_RULE_COLUMNS, (table.name, column, rule), strict=True)
    ]


def _find_invalid_values(ledger: Ledger, table: Table) -> DataFrame:
    violations = [
        when(is_violated, struct(_rule(table, field.name, name)))
        for field in table.fields
        for name, is_violated in _iter_value_rules(field)
    ]
    return (
        ledger.table(table)
        .filter(coalesce(*violations).isNotNull())
        .select(inline(array_compact(array(violations))), _row_key(table))
    )


def _find_duplicate_keys(ledger: Ledger, table: Table) -> DataFrame:
    key_counts = ledger.table(table).groupBy(_row_key(table)).count()
    duplicate_keys = key_counts.filter(isnotnull("row_key") & (col("count") > 1))
    return duplicate_keys.select(*_rule(table, table.key, "duplicate_key"), "row_key")


def _find_dangling_references(ledger: Ledger, table: Table, field: Field) -> DataFrame:
    parent_table = _TABLES_BY_NAME[field.references]
    parent_keys = ledger.table(parent_table).select(
        "household_id", col(parent_table.key).alias(field.name)
    )
    child_df = ledger.table(table).filter(isnotnull(field.name))
    unmatched_df = lookup_join(
        child_df, parent_keys, parent_keys.columns, "left_anti", spread_by=table.key
    )
    return unmatched_df.select(*_rule(table, field.name, "dangling"), _row_key(table))


def _row_key(table: Table) -> Column:
    return col(table.key).alias("row_key")
