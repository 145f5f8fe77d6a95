"""Test raw record loading against a row-by-row reference implementation in plain Python."""

import json
import re
from collections import Counter
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.types import DecimalType

from hearthbook import Ledger, schema
from hearthbook.jobs.load import load_ledgers
from hearthbook.jobs.onboarding import remap_ids
from hearthbook.operators.audit import constraint_violations
from hearthbook.operators.records import payload_fields
from hearthbook.sources.tables import read_table
from tests.builders import make_table_df, read_records
from tests.compare import assert_same_rows, collect_sorted_rows

TABLES_BY_NAME = {table.name: table for table in schema.LEDGER_TABLES}


def parse_field(field, text):
    """Parse text as the field's type, raising ValueError if it violates a field constraint."""
    if text is None:
        valid, value = not field.required, None
    elif field.type == schema.TEXT:
        within_max_length = field.max_length is None or len(text) <= field.max_length
        valid = within_max_length and (not field.allowed or text in field.allowed)
        value = text
    elif field.type == schema.FLAG:
        normalized = text.strip(" ").lower()
        valid = normalized in ("t", "f", "true", "false")
        value = normalized.startswith("t")
    elif field.type == schema.DATE:
        valid = re.fullmatch(r" *\d{4}-\d\d-\d\d *", text, re.ASCII)
        value = date.fromisoformat(text.strip())
    elif isinstance(field.type, DecimalType):
        valid = re.fullmatch(r" *-?\d+(\.\d+)? *", text, re.ASCII)
        value = valid and Decimal(text).quantize(
            Decimal(10) ** -field.type.scale, ROUND_HALF_UP
        )
        valid = valid and abs(value) < 10 ** (field.type.precision - field.type.scale)
    else:
        value = int(text)
        low, high = field.between or (value, value)
        valid = re.fullmatch(r" *-?\d{1,18} *", text, re.ASCII) and low <= value <= high
    if not valid:
        raise ValueError(text)
    return value


def reference_load(records):
    """Return statuses by record ID and loaded rows by (household ID, table name, primary key)."""
    status, loaded_rows = {}, {}
    for record_id, record in sorted({r["record_id"]: r for r in records}.items()):
        table, payload = TABLES_BY_NAME.get(record["table_name"]), None
        with suppress(TypeError, ValueError):
            payload = json.loads(record["payload"])
        if table is None or not isinstance(payload, dict):
            status[record_id] = "unreadable"
            continue
        try:
            row = {
                f.name: parse_field(f, payload.get(f.name, f.default))
                for f in payload_fields(table)
            }
        except ValueError:
            status[record_id] = "invalid"
            continue
        row |= dict.fromkeys(("created_at", "updated_at"), record["received_at"])
        row |= {"household_id": record["household_id"], "record_id": record_id}
        first_row = loaded_rows.setdefault(
            (row["household_id"], table.name, row[table.key]), row
        )
        status[record_id] = "loaded" if first_row is row else "duplicate"

    def has_dangling_reference(row_key, row):
        foreign_keys = [
            (f.references, row[f.name])
            for f in TABLES_BY_NAME[row_key[1]].fields
            if f.references
        ]
        return any(
            key is not None and (row_key[0], name, key) not in loaded_rows
            for name, key in foreign_keys
        )

    while orphaned_keys := [
        row_key
        for row_key, row in loaded_rows.items()
        if has_dangling_reference(row_key, row)
    ]:
        status |= {
            loaded_rows.pop(row_key)["record_id"]: "dangling"
            for row_key in orphaned_keys
        }
    return status, loaded_rows


@pytest.fixture(scope="module", params=["medium_folder", "awkward_folder"])
def loaded(spark, request, tmp_path_factory):
    data_dir = request.getfixturevalue(request.param)
    records = read_table(spark, data_dir, schema.LOAD_RECORDS)
    return data_dir, load_ledgers(records, str(tmp_path_factory.mktemp("load")))


def test_load_matches_reference_implementation(loaded):
    data_dir, result = loaded
    status, loaded_rows = reference_load(read_records(data_dir, schema.LOAD_RECORDS))
    assert len(set(status.values())) == 5
    assert_same_rows(
        collect_sorted_rows(result.outcome, "record_id", "status"), status.items()
    )
    for table in schema.LEDGER_TABLES:
        rows = [row for (_, name, _), row in loaded_rows.items() if name == table.name]
        expected = [[row.get(column) for column in table.columns] for row in rows]
        assert_same_rows(collect_sorted_rows(result.ledger.table(table)), expected)

    quarantined_df = result.quarantine.filter("reason IS NOT NULL")
    rejected = [item for item in status.items() if item[1] != "loaded"]
    assert_same_rows(
        collect_sorted_rows(quarantined_df, "record_id", "status"), rejected
    )
    counts = Counter(name for _, name, _ in loaded_rows)
    assert (
        dict(collect_sorted_rows(result.summary, "table_name", "row_count")) == counts
    )


def test_remap_ids_assigns_new_ids_and_preserves_relationships(spark, loaded):
    data_dir, result = loaded
    existing = Ledger.read(spark, data_dir)
    remapped = remap_ids(result.ledger, existing).ledger
    assert constraint_violations(remapped).isEmpty()
    assert remapped.categories.join(existing.categories, "category_id").isEmpty()

    def collect_categorized_transactions(ledger, *join_keys):
        joined_df = ledger.transactions.join(ledger.categories, list(join_keys))
        return collect_sorted_rows(
            joined_df, "transaction_date", "amount", "category_name"
        )

    expected = collect_categorized_transactions(
        result.ledger, "household_id", "category_id"
    )
    assert collect_categorized_transactions(remapped, "category_id") == expected


def test_rejections_cascade_through_deep_chain_and_rerun_overwrites_tables(
    spark, tmp_path
):
    def make_record(table, **fields):
        payload = {name: str(value) for name, value in fields.items()}
        return {"table_name": table.name, "payload": json.dumps(payload)}

    def make_category(key, parent_id):
        return make_record(
            schema.CATEGORIES,
            category_id=key,
            parent_category_id=parent_id,
            category_name="c",
        )

    def make_budget(key, category_id):
        fields = {"budget_amount": 1, "start_date": "2025-01-01"}
        return make_record(
            schema.BUDGETS, budget_id=key, category_id=category_id, **fields
        )

    cycle = [make_category(101, 102), make_category(102, 101), make_budget(1, 102)]
    chain = [make_budget(2, 1), *(make_category(key, key + 1) for key in range(1, 20))]
    stale_budgets = make_table_df(spark, schema.BUDGETS, [{"budget_amount": 9}] * 3)
    stale_budgets.write.parquet(f"{tmp_path}/budgets.parquet")
    result = load_ledgers(
        make_table_df(spark, schema.LOAD_RECORDS, cycle + chain), str(tmp_path)
    )
    statuses = [
        status
        for _, status in collect_sorted_rows(result.outcome, "record_id", "status")
    ]
    assert statuses == ["loaded"] * len(cycle) + ["dangling"] * len(chain)
    assert collect_sorted_rows(result.ledger.budgets, "budget_id", "is_active") == [
        (1, True)
    ]
