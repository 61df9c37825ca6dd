"""Plain-SQL statements of what several jobs compute, over the extract tables.

Each ``<name>.sql`` states one job's result in standard SQL over views named
like the extract tables (``aw_product``, ``nw_orders``, ...). They serve as
an independent statement of the semantics: the tests run them on DuckDB and
compare with the Spark jobs. A first line ``-- uses: a, b`` names shared
statements that are put in front as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def _raw(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The full SQL of ``name`` with its shared statements as CTEs."""
    body = _raw(name)
    ctes = [f"{u} AS (\n{_raw(u).strip()}\n)" for u in _uses(body)]
    body_lines = [ln for ln in body.splitlines() if not ln.startswith("-- uses:")]
    text = "\n".join(body_lines).strip()
    return ("WITH " + ",\n".join(ctes) + "\n" + text) if ctes else text
