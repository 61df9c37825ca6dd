"""Each job against its plain-SQL statement, run on DuckDB over the same extracts."""

import pytest

from salesmart import jobs
from salesmart.plans.sql import available, statement

NAMES = [n for n in available() if hasattr(jobs, f"{n}_job")]


def test_every_statement_has_a_job():
    shared = {"order_lines", "products", "customers", "customer_lines", "staff", "items", "product_baskets", "pairs",
              "dated_lines", "discounts"}
    assert set(available()) - set(NAMES) <= shared
