"""Synthetic test text and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "an be co da el fi go hu in jo ka le mo nu or pa qui re so tu ve wa xi yo zu é ü ñ".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    """Generates random words, prose and near-duplicate text."""

    def word(self) -> str:
        return "".join(self.choices(_SYLLABLES, k=self.randint(1, 4)))

    def words(self, count: int) -> str:
        return " ".join(self.word() for _ in range(count))

    def prose(self, num_lines: int, words_per_line: int = 20) -> str:
        return "\n".join(self.words(words_per_line) for _ in range(num_lines))

    def reworded(self, text: str, num_replacements: int) -> str:
        words = text.split(" ")
        for _ in range(num_replacements):
            words[self.randrange(len(words))] = self.word()
        return " ".join(words)

    def mistyped(self, text: str, num_edits: int, alphabet: str = "abé😀 ") -> str:
        for _ in range(num_edits):
            pos = self.randint(0, len(text))
            text = (
                text[:pos]
                + self.choice(["", *alphabet])
                + text[pos + self.randint(0, 1) :]
            )
        return text


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Build edge cases: null, blank, short, long and unusual text; null, negative and duplicate IDs; duplicate rows."""
    generator = TextGenerator(99)
    duplicate_text = generator.prose(4)
    null_id_text = generator.prose(4)
    texts = [
        None,
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "one",
        "12 34 -- !!",
        "no break spaces\u0085and\x1fseparators\x00 in 一个 é 😀 İΣ <|endoftext|>",
        "x" * 70_000,
        "same " * 3_000,
        generator.prose(600),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 50, duplicate_text)] * 3,
        (first_id + 50, generator.prose(4)),
        (None, null_id_text),
        (None, None),
        (first_id + 60, null_id_text),
        (-7, generator.prose(3)),
    ]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
