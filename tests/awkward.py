"""A small synthetic test dataset in which nearly every row is an edge case.

Values are drawn from short lists, so ties and duplicates are common. Ids are sparse and sometimes
negative, foreign keys are orphaned or cross households, hierarchies are deep or cyclic, and feeds
contain malformed records.
"""

import json
import random
from datetime import date, datetime, timedelta

from hearthbook import schema
from hearthbook.operators.records import payload_fields
from hearthbook.schema import Table

HOUSEHOLD_IDS = (1, 1, 1, 2, 3, 2**40)
NAMES = (
    "Food",
    "food",
    "Food ",
    "A > B",
    'Say "hi", twice',
    "Café",
    "Дача",
    "🍰",
    "",
    " x ",
)
MERCHANTS = (
    None,
    "",
    " ",
    "Shop",
    "SHOP #12",
    " shop\t #7 ",
    "Shop #1 #2",
    "#9",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "CAFÉ",
    "🍰" * 30,
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
)
TEXTS = (None, "", " padded ", 'a,"b"', "two\r\nlines\n", "back\\slash", "null")
AMOUNTS = (
    "0",
    "0.01",
    "-5",
    "9.99",
    "10",
    "10",
    "10",
    "10.01",
    "33.33",
    "250",
    "-1234.56",
)
TAGS = (None, [], [None], ["", " "], ["Work", " work", "WORK"], ["fête", "FÊTE", "家"])
FLAGS = (True, True, True, False, None)
BOUNDARY_DATES = (
    "2023-12-31",
    "2024-01-01",
    "2024-01-31",
    "2024-02-29",
    "2024-06-30",
    "2024-07-01",
    "2024-09-30",
    "2024-10-01",
    "2024-12-30",
    "2025-03-31",
    "2025-04-01",
    "2025-08-31",
    "2025-09-30",
    "2025-10-01",
    "2025-10-24",
    "2025-10-25",
    "2025-10-31",
    "2025-11-01",
    "2026-10-24",
)
MALFORMED_VALUES = (
    *(
        "",
        " ",
        "x",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1,000",
        "１",
        "1\n",
        "yes",
        "DEBIT",
        " monthly",
    ),
    *(
        "0",
        "6",
        "32",
        "-1",
        " 3 ",
        "003",
        "9" * 18,
        "9" * 19,
        "9.99995",
        "9999999999.995",
    ),
    *(
        "2025-02-29",
        "2025-1-5",
        "0000-01-01",
        " 2024-02-29 ",
        " TRUE ",
        "é" * 101,
        "🍰" * 200,
    ),
    None,
)


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    generator = _EdgeCaseGenerator(random.Random(seed))
    transactions = generator.transactions()
    return {
        schema.CATEGORIES: generator.categories,
        schema.ACCOUNTS: generator.accounts,
        schema.TRANSACTIONS: transactions,
        schema.BUDGETS: [generator.budget() for _ in range(120)],
        schema.GOALS: [generator.goal() for _ in range(80)],
        schema.DEBTS: [generator.debt() for _ in range(90)],
        schema.RECURRING: [generator.template() for _ in range(60)],
        schema.CHANGES: generator.delivered(generator.changes(transactions)),
        schema.STATEMENT_LINES: generator.delivered(generator.statement_lines()),
        schema.LOAD_RECORDS: generator.delivered(
            [generator.record(3 * n - 9) for n in range(900)]
        ),
        schema.BUDGET_TEMPLATES: [
            {"category_name": name, "budget_amount": 50}
            for name in ("Food", "", "🍰", "Unused")
        ],
    }


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.rng, self.pick = rng, rng.choice
        self.category_ids = [*range(-2, 14), 2**53 + 1, 2**53 + 2]
        self.categories = self._categories()
        self.accounts = [self._account(account_id) for account_id in range(-1, 9)]

    def day(self) -> date:
        if self.rng.random() < 0.5:
            return date.fromisoformat(self.pick(BOUNDARY_DATES))
        return date(2025, 11, 2) - timedelta(
            days=self.rng.randrange(self.pick((10, 120)))
        )

    def category_id(self) -> int | None:
        return self.pick(
            [*self.category_ids, 3, 3, 3, 3, 139, 120, 200, 203, 205, None, 999]
        )

    def transaction(self) -> dict:
        day = self.day()
        end_of_day = datetime(day.year, day.month, day.day, 23, 59, 59, 999_999)
        return {
            "household_id": self.pick((*HOUSEHOLD_IDS, 77)),
            "account_id": self.pick((1, 1, 1, 2, 3, -1, None, 99)),
            "category_id": self.category_id(),
            "transaction_date": day,
            "amount": self.pick(AMOUNTS),
            "description": self.pick(TEXTS),
            "merchant": self.pick(
                (*MERCHANTS, "Shop", "Shop", f"Stall {self.rng.randrange(25)}")
            ),
            "transaction_type": self.pick(
                ("debit",) * 5 + ("credit", "credit", "transfer", None)
            ),
            "is_recurring": self.pick(FLAGS),
            "tags": self.pick(TAGS),
            "notes": self.pick(TEXTS),
            "created_at": self.pick(
                (None, end_of_day, end_of_day + timedelta(days=self.pick((1, 45))))
            ),
            "updated_at": self.pick((None, end_of_day)),
        }

    def transactions(self) -> list[dict]:
        rows = [self.transaction() for _ in range(2500)]
        for plan_id, (interval_days, amounts) in enumerate(
            [
                (27, (95, 100, 104)),
                (33, (10, 10, 10, 10)),
                (34, (10, 10, 10)),
                (30, (90, 100, 110)),
            ]
        ):
            for n, amount in enumerate(amounts):
                day = date(2025, 1, 1) + timedelta(days=interval_days * n)
                rows.append(
                    {
                        "merchant": f"Plan {plan_id}",
                        "transaction_date": day,
                        "amount": amount,
                    }
                )
        rows.append(
            {
                "amount": "9999999999.99",
                "category_id": 5,
                "transaction_date": "2023-01-01",
            }
        )
        return [row | {"transaction_id": 7 * n - 70} for n, row in enumerate(rows)]

    def budget(self) -> dict:
        return {
            "household_id": self.pick((*HOUSEHOLD_IDS, 77)),
            "category_id": self.category_id(),
            "budget_period": self.pick(
                ("monthly", "monthly", "quarterly", "yearly", None)
            ),
            "budget_amount": self.pick(
                ("0", "-50", "0.01", "100", "100", "333.33", "800")
            ),
            "start_date": self.day(),
            "end_date": self.pick((None, None, self.day())),
            "is_active": self.pick(FLAGS),
        }

    def goal(self) -> dict:
        return {
            "household_id": self.pick((*HOUSEHOLD_IDS, 78)),
            "target_amount": self.pick(AMOUNTS),
            "current_amount": self.pick((None, *AMOUNTS)),
            "target_date": self.pick((None, self.day(), "2026-10-24", "2027-01-01")),
            "priority": self.pick((None, 1, 1, 5)),
            "is_active": self.pick(FLAGS),
        }

    def debt(self) -> dict:
        return {
            "household_id": self.pick(HOUSEHOLD_IDS),
            "current_balance": self.pick(
                ("0", "-10", "0.01", "50", "600", "1000", "1200", "6001")
            ),
            "interest_rate": self.pick(
                ("0", "0", "0.12", "0.12", "0.1899", "-0.05", "9.9999")
            ),
            "minimum_payment": self.pick(
                ("0", "-1", "1", "10", "10.01", "12", "75", "2000")
            ),
            "payment_due_day": self.pick((None, 1, 29, 31)),
            "is_active": self.pick(FLAGS),
        }

    def template(self) -> dict:
        return {
            "household_id": self.pick((*HOUSEHOLD_IDS, 77)),
            "category_id": self.category_id(),
            "description": "Standing order",
            "amount": self.pick(AMOUNTS),
            "frequency": self.pick((None, *schema.FREQUENCIES)),
            "start_date": self.day(),
            "end_date": self.pick((None, None, self.day())),
            "next_occurrence": self.pick((self.day(), self.day(), "2026-10-25")),
            "is_active": self.pick(FLAGS),
        }

    def changes(self, transactions: list[dict]) -> list[dict]:
        target_ids = [row["transaction_id"] for row in transactions[:150]]
        target_ids += [10**9 + n for n in range(60)]
        return [
            self.transaction()
            | {
                "change_id": 5 * n,
                "change_type": self.pick(("insert", "update", "delete")),
                "changed_at": self.pick(
                    ("2025-10-25 23:59:59", "2025-10-26", "2025-10-28 08:00")
                ),
                "transaction_id": self.pick(
                    (0, self.pick(target_ids), self.pick(target_ids))
                ),
            }
            for n in range(500)
        ]

    def statement_lines(self) -> list[dict]:
        validated_columns = (
            "transaction_date",
            "amount",
            "merchant",
            "transaction_type",
            "is_recurring",
        )
        lines = []
        for n in range(400):
            account = self.pick(self.accounts)
            line = {
                "line_id": n**5 - 100,
                "batch_id": n // 4,
                "household_id": account["household_id"],
                "account_id": self.pick((account["account_id"],) * 6 + (None, 1, 99)),
                "category_id": self.pick((None, None, self.category_id())),
                "statement_date": self.pick((None, " ", " 2025-10-26", "0001-01-01")),
                "description": self.pick(TEXTS),
            }
            for name in validated_columns:
                line[name] = self._text(schema.TRANSACTIONS.field(name))
            lines.append(line)
        resent_lines = [
            line | {"line_id": line["line_id"] + 2, "batch_id": 500}
            for line in lines[4:8]
        ]
        return lines + resent_lines

    def record(self, record_id: int) -> dict:
        table = self.pick((*schema.LEDGER_TABLES, schema.CATEGORIES))
        included_fields = [
            field for field in payload_fields(table) if self.rng.random() < 0.93
        ]
        payload = json.dumps(
            {field.name: self._text(field) for field in included_fields}
        )
        return {
            "record_id": record_id,
            "household_id": self.rng.randrange(10),
            "table_name": self.pick(
                (table.name,) * 30 + (None, table.name.upper(), "receipts")
            ),
            "payload": self.pick(
                (payload,) * 40 + (None, "", "[]", '"text"', payload[:-1])
            ),
        }

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Shuffle the rows and duplicate some to simulate out-of-order, at-least-once delivery."""
        with_duplicates = rows + self.rng.sample(rows, len(rows) // 5)
        return self.rng.sample(with_duplicates, len(with_duplicates))

    def _text(self, field: schema.Field) -> str | None:
        if self.rng.random() < 0.08:
            return self.pick(MALFORMED_VALUES)
        valid_by_type = {
            schema.ID: self.pick(("1", "2", "3", " 4", "05", "6", "7", "-8")),
            schema.INTEGER: "5",
            schema.MONEY: self.pick(("12", "-0.005", "2.675", "1.00499")),
            schema.RATE: "0.12345",
            schema.DATE: str(self.day()),
            schema.FLAG: self.pick(("t", "F", "true", "False")),
            schema.TEXT: self.pick(field.allowed or ("", "abc", " é ")),
        }
        return valid_by_type[field.type]

    def _categories(self) -> list[dict]:
        parents = {
            node: self.pick([None, *self.category_ids[:n]])
            for n, node in enumerate(self.category_ids)
        }
        parents |= {100: None} | {node: node - 1 for node in range(101, 140)}
        parents |= {
            200: 200,
            201: 202,
            202: 203,
            203: 201,
            199: 203,
            198: 199,
            205: 999,
            206: 205,
        }
        return [
            {
                "category_id": node,
                "household_id": self.pick(HOUSEHOLD_IDS),
                "category_name": self.pick(NAMES),
                "parent_category_id": parent,
                "category_type": self.pick(
                    ("expense", "expense", "income", "transfer", None)
                ),
                "is_essential": self.pick(FLAGS),
            }
            for node, parent in parents.items()
        ]

    def _account(self, account_id: int) -> dict:
        return {
            "account_id": account_id,
            "household_id": (*HOUSEHOLD_IDS, 50)[account_id % 7],
            "account_name": self.pick(NAMES),
            "account_type": self.pick((None, *schema.ACCOUNT_TYPES[:3])),
            "current_balance": self.pick((None, None, *AMOUNTS)),
            "is_active": self.pick(FLAGS),
        }
