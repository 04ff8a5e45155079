"""Helpers for keying documents and isolating input columns from the operators' internal columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

KEY = ("id", "version")
MAX_ID = 2**63 - 1


def to_keyed(docs: DataFrame) -> DataFrame:
    """Convert documents to (`id`, `version`, `text`, `row`), with a non-null `KEY` that sorts like `doc_id`.

    `version` distinguishes texts that share a `doc_id`. `row` is a struct of the input columns with `text` set to null.
    """
    text = F.col("text").cast("string")
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("id"),
        F.hash(text).alias("version"),
        text.alias("text"),
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row"),
    )


def from_keyed(docs: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input columns packed by `to_keyed`, using the current `text` and adding `result_columns`."""
    row = F.col("row")
    for name in ("text", *result_columns):
        row = row.withField(name, F.col(name))
    return docs.select(row.alias("row")).select("row.*")


def key_to_doc_id(id_column: str) -> Column:
    """Convert a key id column back to `doc_id`, mapping the `MAX_ID` sentinel to null."""
    return F.nullif(F.col(id_column), F.lit(MAX_ID))


def row_tiebreaker() -> Column:
    """Return a deterministic tiebreaker for rows that share a key but differ in other columns."""
    return F.xxhash64(F.to_json("row"))
