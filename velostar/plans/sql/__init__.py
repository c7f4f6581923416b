"""Reference SQL for the queries, in DuckDB's dialect, used to test them.

Each ``NAME.sql`` states what the query ``NAME`` returns over the operational
tables registered as views under their own names.  Queries that read the sales
fact refer to a ``fact_sales`` relation; :func:`reference_sql` prepends its
definition (``fact_sales.sql``) as a common table expression.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "fact_sales.sql")


def reference_sql(name: str) -> str:
    """The complete reference SQL of query ``name``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text().strip()
    if "fact_sales" not in text:
        return text
    fact = resources.files(__package__).joinpath("fact_sales.sql").read_text().strip()
    fact = "\n".join(line for line in fact.splitlines() if not line.startswith("--"))
    prelude = f"fact_sales AS (\n{fact}\n)"
    if text.upper().startswith("WITH "):
        return f"WITH {prelude},\n{text[5:]}"
    return f"WITH {prelude}\n{text}"
