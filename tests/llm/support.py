"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import table
from tidemark.llm.frames import BROADCAST_ROWS_SETTING
from tidemark.sources.workspace import session_settings

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
row key size shard slot lot site features keep spans sketch epoch doc position content digest ids
words copies start length payload rank score _part _route
""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé zü".split()


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: int) -> str:
    words = generate_words(num_words, seed)
    return " ".join(
        f"{' '.join(words[n : n + 9]).capitalize()}." for n in range(0, num_words, 9)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""

    def build_row(doc_id, text, source="web"):
        return (
            doc_id,
            text,
            source and "en",
            source,
            None if text is None else len(text),
        )

    return table(spark, [build_row(*row) for row in rows], DOCUMENTS_SCHEMA)


EDGE_CASE_ROWS = [
    (1, generate_prose(40, 1), "web"),
    (1, generate_prose(40, 1), "web"),
    (1, generate_prose(30, 2), "books"),
    (2, None, "web"),
    (3, "", None),
    (4, " \t\r\n\x0b\x0c", "web"),
    (5, "one", None),
    (6, generate_prose(60_000, 3), "books"),
    (7, "x" * 20_000, "web"),
    (8, "Ünï code 😀 İ line <|endoftext|> nul\x00byte", ""),
    (None, generate_prose(40, 1), "web"),
    (None, generate_prose(25, 4), None),
    (None, None, None),
]


def make_edge_case_documents(spark) -> DataFrame:
    """Build a documents DataFrame of edge cases.

    Covers nulls in every document column, blank and long texts, duplicate rows and ids, and
    conflicting column names.
    """
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def assert_passed_through(rows: list[dict], *overwritten_columns: str) -> None:
    passthrough_columns = set(CONFLICTING_COLUMNS) - set(overwritten_columns)
    assert rows and all(
        row[name] == "mine" for row in rows for name in passthrough_columns
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    return {row[id_column]: row for row in collect_rows(df)}


def disable_broadcasts(spark):
    """Return a context manager that forces the code paths for tables too large to broadcast."""
    overrides = {
        BROADCAST_ROWS_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return session_settings(spark, overrides)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tokenizer_file(filename: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)
