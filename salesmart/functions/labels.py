"""Category labels of the season classifier."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category name -> class code used by the season classifier, in code order.
CATEGORY_CODES = {
    "Clothes": 1, "Accessories": 2, "Dairy Products": 3, "Grains/Cereals": 4, "Produce": 5,
    "Seafood": 6, "Condiments": 7, "Confections": 8, "Beverages": 9, "Meat/Poultry": 10,
    "Bikes": 11, "Components": 12,
}

# The one label rewrite applied before coding: the whole value 'Clothing'
# (exact, case-sensitive) becomes 'Clothes'.
LABEL_REWRITES = {"Clothing": "Clothes"}


def clean_category(category: Column | str) -> Column:
    """Apply the whole-value label rewrites; other values pass unchanged."""
    category = F.col(category) if isinstance(category, str) else category
    out = category
    for old, new in LABEL_REWRITES.items():
        out = F.when(category == F.lit(old), F.lit(new)).otherwise(out)
    return out


def _code_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in CATEGORY_CODES.items()))


def category_code(category: Column | str) -> Column:
    """Class code of an exact category name; null for any other text."""
    category = F.col(category) if isinstance(category, str) else category
    return F.try_element_at(_code_map(), category).cast("int")


def category_name(code: Column | str) -> Column:
    """Category name of a class code; null for an unknown code."""
    code = F.col(code) if isinstance(code, str) else code
    names = F.create_map(*chain.from_iterable((F.lit(v), F.lit(k)) for k, v in CATEGORY_CODES.items()))
    return F.try_element_at(names, code.cast("int"))
