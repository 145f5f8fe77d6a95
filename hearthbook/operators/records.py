"""Schema-driven validation and default values for raw insert records.

Each record names a ledger table and contains one row as a JSON object of string values, with IDs
scoped to its household. Records with an unknown table or a payload that is not a JSON object are
skipped, and duplicate records count once. Each check deduplicates its results rather than the
input records, so payloads are never shuffled.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    lit,
    map_contains_key,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType, LongType

from hearthbook.functions.binding import let
from hearthbook.functions.parsing import (
    matches_type_format,
    parse_as,
    parse_json_object,
)
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.schema import ID, LEDGER_TABLES, TEXT, TIMESTAMP, Field, Table

RECORD_COLUMNS = ["record_id", "household_id", "table_name"]

_TYPE_RULES = {
    LongType: "not_integer",
    IntegerType: "not_integer",
    DecimalType: "not_decimal",
    DateType: "not_date",
    BooleanType: "not_boolean",
}


def payload_fields(table: Table) -> Iterator[Field]:
    """Yield the fields a payload may set: all except ``household_id``, ``tags`` and timestamps."""
    for field in table.fields:
        if field.name not in ("household_id", "tags") and field.type != TIMESTAMP:
            yield field


def with_parsed_payload(records: DataFrame) -> DataFrame:
    """Parse the payload into a ``fields`` map, null for unknown tables or malformed payloads."""
    is_ledger_table = col("table_name").isin([table.name for table in LEDGER_TABLES])
    fields = when(is_ledger_table, parse_json_object(col("payload")))
    return records.withColumn("fields", fields)


def payload_text(field: Field) -> Column:
    """Return the field's raw string value from the payload, or null if it is omitted or null."""
    return try_element_at("fields", lit(field.name))


def is_omitted(field: Field) -> Column:
    """Check whether the payload omits the field. An explicit null does not count as omitted."""
    return ~map_contains_key("fields", field.name)


def text_or_default(field: Field) -> Column:
    """Return the field's raw string value from the payload, or its default if it is omitted."""
    return when(is_omitted(field), lit(field.default)).otherwise(payload_text(field))


def first_violated_rule(field: Field, text: Column) -> Column:
    """Return the first field rule that ``text`` violates, or null. Keys are checked separately."""
    violation = when(
        text.isNull(), lit("missing" if field.required else None).cast(TEXT)
    )
    if field.allowed:
        violation = violation.when(~text.isin(*field.allowed), "not_allowed")
    if field.max_length is not None:
        violation = violation.when(length(text) > field.max_length, "too_long")
    if field.type != TEXT:
        type_rule = _TYPE_RULES[type(field.type)]
        violation = violation.when(~matches_type_format(text, field.type), type_rule)
        if field.between is not None:
            violation = violation.when(
                ~parse_as(text, ID).between(*field.between), "out_of_range"
            )
        cast_rule = "overflow" if isinstance(field.type, DecimalType) else type_rule
        violation = violation.when(parse_as(text, field.type).isNull(), cast_rule)
    return violation


def payload_violated_rule(field: Field) -> Column:
    """Apply ``first_violated_rule`` to the field's payload value."""
    # Inlining the rules for all fields generates a Java method too large to JIT-compile.
    return let(payload_text(field), lambda text: first_violated_rule(field, text))


def payload_id(field: Field) -> Column:
    """Parse a primary or foreign key from the payload; null if missing or not an integer."""
    return let(payload_text(field), lambda text: parse_as(text, ID))


def check_required(records: DataFrame) -> DataFrame:
    """Find required fields, excluding primary keys, that are omitted or null."""
    required_fields = _explode_fields(
        records, lambda table, field: field.required and field.name != table.key
    )
    return (
        required_fields.filter(col("value").isNull())
        .select(*RECORD_COLUMNS, "column_name")
        .distinct()
    )


def check_enums(records: DataFrame) -> DataFrame:
    """Find values that do not exactly match one of their column's allowed values."""
    return (
        _find_violations(records, lambda field: bool(field.allowed))
        .drop("rule")
        .distinct()
    )


def check_ranges(records: DataFrame) -> DataFrame:
    """Find goal priorities and debt due days that are ``not_integer`` or ``out_of_range``."""
    return _find_violations(records, lambda field: field.between is not None).distinct()


def check_sizes(records: DataFrame) -> DataFrame:
    """Find ``too_long`` strings, and ``not_decimal`` or ``overflow`` amounts and rates."""

    def has_size_limit(field: Field) -> bool:
        return field.max_length is not None or isinstance(field.type, DecimalType)

    return _find_violations(records, has_size_limit).drop("value").distinct()


def check_keys(records: DataFrame) -> DataFrame:
    """Find ``missing_key``, ``duplicate_key`` and ``dangling`` foreign key violations.

    When records share a primary key, all but the one with the lowest record ID are duplicates. A
    foreign key resolves if any record in the household has that key, even an otherwise invalid one.
    """

    def build_key_columns(table: Table, field: Field) -> dict[str, Column]:
        return {
            "is_key": lit(field.name == table.key),
            "is_given": payload_text(field).isNotNull(),
            "id_table": lit(field.references or table.name),
            "id": payload_id(field),
        }

    ids = checkpoint(
        _explode_fields(records, lambda _, field: field.type == ID, build_key_columns)
    )
    join_keys = ["household_id", "id_table", "id"]
    key_owners = (
        ids.filter("is_key").groupBy(join_keys).agg(F.min("record_id").alias("owner"))
    )
    is_key, owner = col("is_key"), col("owner")
    rule = (
        when(is_key & col("id").isNull(), "missing_key")
        .when(is_key & (owner < col("record_id")), "duplicate_key")
        .when(col("is_given") & owner.isNull(), "dangling")
    )
    return (
        lookup_join(ids, key_owners, join_keys, "left", spread_by="record_id")
        .select(*RECORD_COLUMNS, "column_name", rule.alias("rule"))
        .filter(col("rule").isNotNull())
        .distinct()
    )


def apply_defaults(records: DataFrame) -> DataFrame:
    """Return the resolved value and a ``defaulted`` flag for each field that has a default.

    Defaults apply only to omitted fields; explicit nulls are preserved.
    """

    def build_default_columns(_: Table, field: Field) -> dict[str, Column]:
        return {
            "value": text_or_default(field),
            "defaulted": is_omitted(field),
            "created_at": col("received_at"),
        }

    return _explode_fields(
        records, lambda _, field: field.default is not None, build_default_columns
    ).distinct()


def _value_columns(_: Table, field: Field) -> dict[str, Column]:
    return {"value": payload_text(field)}


def _explode_fields(
    records: DataFrame,
    field_filter: Callable[[Table, Field], bool],
    build_columns: Callable[[Table, Field], dict[str, Column]] = _value_columns,
) -> DataFrame:
    """Explode parseable records into one row per matching field, with ``build_columns`` output."""
    field_rows = when(col("fields").isNull(), None)
    for table in LEDGER_TABLES:
        field_structs = [
            struct(
                lit(field.name).alias("column_name"),
                *[
                    column.alias(name)
                    for name, column in build_columns(table, field).items()
                ],
            )
            for field in payload_fields(table)
            if field_filter(table, field)
        ]
        if field_structs:
            field_rows = field_rows.when(
                col("table_name") == table.name, array(field_structs)
            )
    return with_parsed_payload(records).select(*RECORD_COLUMNS, inline(field_rows))


def _find_violations(
    records: DataFrame, field_filter: Callable[[Field], bool]
) -> DataFrame:
    """Return the ``rule`` and ``value`` for each matching field with an invalid non-null value."""

    def build_violation_columns(_: Table, field: Field) -> dict[str, Column]:
        return {"rule": payload_violated_rule(field), "value": payload_text(field)}

    return _explode_fields(
        records, lambda _, field: field_filter(field), build_violation_columns
    ).dropna(subset=["rule", "value"])
