"""Small synthetic text corpora for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthbook.sources.tables import create_literal_df

Document = tuple[int | None, str | None]

SYLLABLES = {
    "north": "ka ki ko ta ti to sa si na ni ma mi ra ri".split(),
    "south": "bé bè dou dé gu gé lè lou vé veu jé zou çu".split(),
    "east": "жа жи до ду бы бе го гу ля ле вы ве".split(),
}

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "data",
    "key",
    "result",
    "count",
    "size",
    "TEXT",
    "a.b",
)


def words(seed: int, count: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, language: str = "north") -> str:
    return " ".join(words(seed, count, language))


def apply_word_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        position = rng.randrange(len(tokens))
        new_word = f"new{seed}x{edit_index}"
        tokens[position : position + 1] = rng.choice(
            [[new_word], [], [tokens[position], new_word]]
        )
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, blanks, duplicate rows and ids, extreme ids, Unicode and long text."""
    duplicate_text = generate_text(901, 120)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "12 + 30 = 42"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, generate_text(902, 90)),
        (9006, generate_text(903, 90)),
        (None, generate_text(904, 90)),
        (None, None),
        (-(2**63), "漢字 🙂 é İ ß   x\x00y <|endoftext|>"),
        (2**63 - 1, "x" * 3_000),
        (9007, generate_text(905, 60_000)),
    ]


def make_documents_df(spark: SparkSession, documents: Sequence[Document]) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions, with conflicting extra columns."""
    df = create_literal_df(spark, documents, "doc_id bigint, text string").coalesce(3)
    return df.select(
        "*", *[lit("given").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))
