"""Helpers for building small corpus test inputs. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "part",
    "salt",
    "key",
    "row",
    "node",
    "group",
    "digest",
    "size",
    "payload",
    "rank",
    "score",
    "keep",
    "log_weight",
    "gumbel",
    "is_good",
    "text_hash",
    "secrets",
    "turns",
    "first",
    "hash",
    "slot",
    "buckets",
    "start",
    "end",
    "ids",
    "with.dot",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "it's  they'll   go\n\n  now ",
    "nul\x00byte \ufeff and\u00a0 no-break \u2003 space\u0085 \u3000 x",
    "\U0001f600 e\u0301 中文字 Привет мир",
    "before<|endoftext|> after",
    "1234 ... !!! 56",
]


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Create a corpus DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(2)
    return df.select(
        "*", *(F.lit("extra").alias(column) for column in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, docs) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs."""
    rows = [
        (doc_id, text, "xx", None, text and len(text) or None) for doc_id, text in docs
    ]
    return table(spark, "documents", rows)


def words(seed, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def make_random_text(seed, count: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(seed, count))


def apply_random_edits(seed, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word insertions, deletions or substitutions to the text."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        new_token = rng.choice(["xx", "yy", "zz"])
        tokens[index : index + 1] = rng.choice(
            [[], [new_token], [new_token, tokens[index]]]
        )
    return " ".join(tokens)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
