"""Remap the ids of newly loaded households so they are unique across the whole ledger.

A loaded ledger's ids are unique only within a household, but the analyses join on id alone.
Without remapping, one household's category 4 could collide with another's.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from hearthbook.ledger import Ledger
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.ranking import assign_ids
from hearthbook.schema import LEDGER_TABLES, Table
from hearthbook.session import run_concurrently


class IdRemapResult(NamedTuple):
    """The remapped ledger and the mapping from each row's ``local_id`` to its ``ledger_id``."""

    ledger: Ledger
    id_map: DataFrame


def remap_ids(
    incoming: Ledger,
    existing: Ledger,
    preassigned_ids: Mapping[str, DataFrame] | None = None,
) -> IdRemapResult:
    """Assign ids after each table's maximum id in ``existing`` and update all foreign keys.

    Ids are assigned in household and local id order, so the result is deterministic. For tables
    whose ids are assigned elsewhere, ``preassigned_ids`` provides ``household_id``, ``local_id``
    and ``ledger_id``.
    """

    def build_id_map(table: Table) -> DataFrame:
        if preassigned_ids and table.name in preassigned_ids:
            return preassigned_ids[table.name]
        max_id = existing.table(table).agg(zeroifnull(F.max(table.key))).first()[0]
        keys = incoming.table(table).select(
            "household_id", col(table.key).alias("local_id")
        )
        return assign_ids(keys, ["household_id", "local_id"], "ledger_id", max_id + 1)

    table_names = [table.name for table in LEDGER_TABLES]
    id_maps = dict(
        zip(
            table_names,
            run_concurrently(incoming.spark, build_id_map, LEDGER_TABLES),
            strict=True,
        )
    )

    def remap_table(table: Table) -> DataFrame:
        df = source_df = incoming.table(table)
        foreign_keys = {
            field.name: field.references for field in table.fields if field.references
        }
        for column, target_table in {table.key: table.name, **foreign_keys}.items():
            id_map = id_maps[target_table].withColumnRenamed("local_id", column)
            df = lookup_join(
                df,
                id_map,
                ["household_id", column],
                "left",
                spread_by=table.key,
                census=source_df,
            )
            df = df.drop(column).withColumnRenamed("ledger_id", column)
        return df.select(table.columns)

    return IdRemapResult(
        Ledger.of(
            incoming.spark,
            **{table.name: remap_table(table) for table in LEDGER_TABLES}
        ),
        reduce(
            DataFrame.unionByName,
            [
                df.select(lit(name).alias("table_name"), "*")
                for name, df in id_maps.items()
            ],
        ),
    )
