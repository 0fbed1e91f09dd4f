"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "tag",
    "row",
    "pos",
    "score",
    "ids",
    "node",
    "runs",
    "lines",
    "kept",
    "_salt",
    "_place",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "it's we'LL 'x ''s 12.5% a1b2",
    "two  spaces   \t tab\r\n \n end ",
    "naïve Ünïcode é 日本語のテキスト \U0001f600\U0001f3fd",
    "no break   wide　 line  sep\u0085 \x1c \x00 end",
    "<|endoftext|> is ordinary text",
    "a" * 3000 + " " * 500 + "ab" * 2000,
]


class TextGenerator(Random):
    """Generate text from synthetic words of two to four syllables, skewed towards the start of the vocabulary."""

    def __init__(self, seed: int = 1):
        super().__init__(seed)
        syllables = [
            consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiouö"
        ]
        self.vocabulary = [
            "".join(self.choices(syllables, k=self.randint(2, 4))) for _ in range(3000)
        ]

    def words(self, count: int) -> list[str]:
        return [
            self.vocabulary[int(len(self.vocabulary) ** self.random()) - 1]
            for _ in range(count)
        ]

    def prose(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` after ``n_edits`` random word insertions, deletions or substitutions."""
        words = text.split(" ")
        for _ in range(n_edits):
            index, (n_deleted, n_inserted) = self.randrange(len(words)), self.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            words[index : index + n_deleted] = self.choices(
                self.vocabulary, k=n_inserted
            )
        return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    docs = frame(spark, rows, "doc_id long, text string").repartition(3)
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
