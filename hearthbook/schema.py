"""Table definitions: the type, constraints and default of every column.

Readers take their schemas from this module, and record validation and loaders take their rules
from it, so each constraint is defined only once.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
RATE = DecimalType(5, 4)

# Partition column for stored transactions: the first day of the transaction's month.
MONTH_PARTITION = "transaction_month"

# Allowed values for the enum columns.
CATEGORY_TYPES = ("income", "expense", "transfer")
ACCOUNT_TYPES = ("checking", "savings", "credit_card", "investment", "loan")
TRANSACTION_TYPES = ("debit", "credit", "transfer")
BUDGET_PERIODS = ("monthly", "quarterly", "yearly")
GOAL_TYPES = ("savings", "debt_payoff", "investment", "emergency_fund", "other")
DEBT_TYPES = (
    "credit_card",
    "student_loan",
    "mortgage",
    "personal_loan",
    "auto_loan",
    "other",
)
FREQUENCIES = ("daily", "weekly", "biweekly", "monthly", "quarterly", "yearly")


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a string; ``references`` is a foreign key's table."""

    name: str
    type: DataType
    required: bool = False
    default: str | None = None
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    between: tuple[int, int] | None = None
    references: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


_HOUSEHOLD_ID_FIELD = Field("household_id", ID, required=True)
_CATEGORY_ID_FIELD = Field("category_id", ID, references="categories")
_IS_ACTIVE_FIELD = Field("is_active", FLAG, default="true")
_CREATED_AT_FIELD = Field("created_at", TIMESTAMP)

CATEGORIES = Table(
    "categories",
    (
        Field("category_id", ID, required=True),
        _HOUSEHOLD_ID_FIELD,
        Field("category_name", TEXT, required=True, max_length=100),
        Field("parent_category_id", ID, references="categories"),
        Field("category_type", TEXT, allowed=CATEGORY_TYPES),
        Field("is_essential", FLAG, default="false"),
        _CREATED_AT_FIELD,
    ),
)

ACCOUNTS = Table(
    "accounts",
    (
        Field("account_id", ID, required=True),
        _HOUSEHOLD_ID_FIELD,
        Field("account_name", TEXT, required=True, max_length=100),
        Field("account_type", TEXT, allowed=ACCOUNT_TYPES),
        Field("current_balance", MONEY, default="0.00"),
        Field("currency", TEXT, default="USD", max_length=3),
        _IS_ACTIVE_FIELD,
        _CREATED_AT_FIELD,
    ),
)

TRANSACTIONS = Table(
    "ledger_transactions",
    (
        Field("transaction_id", ID, required=True),
        _HOUSEHOLD_ID_FIELD,
        Field("account_id", ID, references="accounts"),
        _CATEGORY_ID_FIELD,
        Field("transaction_date", DATE, required=True),
        Field("amount", MONEY, required=True),
        Field("description", TEXT),
        Field("merchant", TEXT, max_length=200),
        Field("transaction_type", TEXT, allowed=TRANSACTION_TYPES),
        Field("is_recurring", FLAG, default="false"),
        Field("tags", ArrayType(TEXT)),
        Field("notes", TEXT),
        _CREATED_AT_FIELD,
        Field("updated_at", TIMESTAMP),
    ),
)

BUDGETS = Table(
    "budgets",
    (
        Field("budget_id", ID, required=True),
        _HOUSEHOLD_ID_FIELD,
        _CATEGORY_ID_FIELD,
        Field("budget_period", TEXT, allowed=BUDGET_PERIODS),
        Field("budget_amount", MONEY, required=True),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        _IS_ACTIVE_FIELD,
        _CREATED_AT_FIELD,
    ),
)

GOALS = Table(
    "financial_goals",
    (
        Field("goal_id", ID, required=True),
        _HOUSEHOLD_ID_FIELD,
        Field("goal_name", TEXT, required=True, max_length=200),
        Field("goal_type", TEXT, allowed=GOAL_TYPES),
        Field("target_amount", MONEY, required=True),
        Field("current_amount", MONEY, default="0.00"),
        Field("target_date", DATE),
        Field("priority", INTEGER, between=(1, 5)),
        _IS_ACTIVE_FIELD,
        _CREATED_AT_FIELD,
    ),
)

DEBTS = Table(
    "debts",
    (
        Field("debt_id", ID, required=True),
        _HOUSEHOLD_ID_FIELD,
        Field("debt_name", TEXT, required=True, max_length=200),
        Field("debt_type", TEXT, allowed=DEBT_TYPES),
        Field("principal_amount", MONEY, required=True),
        Field("current_balance", MONEY, required=True),
        Field("interest_rate", RATE, required=True),
        Field("minimum_payment", MONEY, required=True),
        Field("payment_due_day", INTEGER, between=(1, 31)),
        Field("start_date", DATE, required=True),
        _IS_ACTIVE_FIELD,
        _CREATED_AT_FIELD,
    ),
)

RECURRING = Table(
    "recurring_transactions",
    (
        Field("recurring_id", ID, required=True),
        _HOUSEHOLD_ID_FIELD,
        _CATEGORY_ID_FIELD,
        Field("description", TEXT, required=True, max_length=200),
        Field("amount", MONEY, required=True),
        Field("frequency", TEXT, allowed=FREQUENCIES),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field("next_occurrence", DATE, required=True),
        _IS_ACTIVE_FIELD,
        _CREATED_AT_FIELD,
    ),
)

LEDGER_TABLES = (TRANSACTIONS, CATEGORIES, ACCOUNTS, BUDGETS, GOALS, DEBTS, RECURRING)

# The three raw feeds have at-least-once delivery; rows with the same key are duplicates.
CHANGES = Table(
    "transaction_changes",
    (
        Field("change_id", ID, required=True),
        Field("change_type", TEXT, required=True),
        Field("changed_at", TIMESTAMP, required=True),
        *TRANSACTIONS.fields,
    ),
)

STATEMENT_LINES = Table(
    "transaction_imports",
    (
        Field("line_id", ID, required=True),
        Field("batch_id", ID, required=True),
        _HOUSEHOLD_ID_FIELD,
        Field("account_id", ID),
        Field("category_id", ID),
        Field("statement_date", TEXT),
        Field("transaction_date", TEXT),
        Field("amount", TEXT),
        Field("description", TEXT),
        Field("merchant", TEXT),
        Field("transaction_type", TEXT),
        Field("is_recurring", TEXT),
    ),
)

LOAD_RECORDS = Table(
    "load_records",
    (
        Field("record_id", ID, required=True),
        _HOUSEHOLD_ID_FIELD,
        Field("table_name", TEXT),
        Field("payload", TEXT),
        Field("received_at", TIMESTAMP, required=True),
    ),
)

BUDGET_TEMPLATES = Table(
    "budget_templates",
    (
        Field("category_name", TEXT, required=True),
        Field("budget_amount", MONEY, required=True),
    ),
)
