"""Seeded, partition-independent train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 2 ** 32


def hash_fraction(seed: int, parts: list[Column]) -> Column:
    """A value in [0, 1) from the MD5 of the seed and the row's key text.

    It depends only on the seed and the key, never on partitioning or row
    order, and any SQL engine with MD5 can repeat it.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head / F.lit(_SCALE)


def flag_test_rows(df: DataFrame, key: list[str], seed: int, test_fraction: float,
                   flag: str = "is_test") -> DataFrame:
    """Add ``flag``: true for about ``test_fraction`` of rows, chosen by key hash.

    Where all rows of a small table would fall on one side, those with the
    hash nearest to the other side move over, so that neither is empty.
    """
    fraction = hash_fraction(seed, [F.col(c) for c in key])
    lowest, highest = df.agg(F.min(fraction), F.max(fraction)).first()
    if lowest is None or lowest < test_fraction <= highest:
        return df.withColumn(flag, fraction < F.lit(test_fraction))
    return df.withColumn(flag, fraction < F.lit(highest) if highest < test_fraction else fraction <= F.lit(lowest))
