"""Column expressions and constants that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SEPARATORS = r"[\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """The text, with '' for NULL."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """Words of a text: maximal runs of characters other than the separators."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a document row that also tells apart rows sharing a doc_id.

    Rows equal in both id and text share a key; every operator treats them alike.
    """
    return F.xxhash64(F.col(doc_id), text_or_empty(text))


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop input columns whose names (in any case) an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def carried(docs: DataFrame, **needed: Column) -> DataFrame:
    """The input row as one struct ``_input``, beside the columns that an operator reads, whatever names the input has."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("_input"), *[column.alias(name) for name, column in needed.items()])
