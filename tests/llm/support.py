"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.corpus import SCHEMAS
from mealmart.operators.frames import create_local_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu ta se ri po".split(),
    "bb": "sch ver ung ein eit zu gen hof".split(),
    "cc": "жа ро ми ну ше да ки лё".split(),
}


def prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of doc_id, text and optional lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return table(
        spark,
        "documents",
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus others likely to cause name collisions or quoting errors."""
    return df.withColumns(
        {name: F.lit("x") for name in (*names, "count", "_result", "a.b")}
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to `text`, or to its closest substring if `anywhere`."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (text_char != pattern_char),
                )
            )
    return min(row) if anywhere else row[-1]


def mutate_text(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abé😀 "
) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * n_inserted
            + text[position + n_deleted :]
        )
    return text
