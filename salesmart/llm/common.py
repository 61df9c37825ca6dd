"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import new_run_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a rerun of
    every step before.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    Without this, the optimizer may copy an expression into a lambda and
    compute it again for every array element.
    """
    return F.transform(F.array(value), body)[0]


def packed(docs: DataFrame, *extra: Column) -> DataFrame:
    """All columns of ``docs`` in one struct ``doc``, so that no working column can clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *extra)


def unpacked(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The inverse of :func:`packed`; an added column replaces one of the same name."""
    return df.select(*[F.col("doc")[c].alias(c) for c in columns if c not in added],
                     *[value.alias(name) for name, value in added.items()])


def words_of(text: Column) -> Column:
    """The words of a text, in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def row_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of a document row. Only copies of the row, id included, share it."""
    return F.xxhash64(doc_id, text)
