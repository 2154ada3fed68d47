"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, Row, SparkSession

_SYLLABLES = "ka lo mi ter un sa re vo di nel pra tu sho ge bi wan".split()
_LEXICON = "the of and to a in is that for it".split() + [
    "".join(syllables)
    for length in (2, 3)
    for syllables in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(_LEXICON) + 3)))


class TextGenerator:
    """Seeded generator of synthetic text with Zipf-distributed word frequencies."""

    def __init__(self, seed: int = 0) -> None:
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return self.random.choices(_LEXICON, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)

    def phrase(self, count: int) -> str:
        return " ".join(self.words(count))

    def prose(self, n_lines: int = 6) -> str:
        sentences = (self.phrase(self.random.randint(10, 25)) for _ in range(n_lines))
        return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.random.choice(_LEXICON[100:])
        return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of English documents with IDs starting at 0, in random row order."""
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(n_partitions)


def collect_by_doc_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row["doc_id"])


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
