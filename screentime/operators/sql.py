"""Assembly of the reference SQL (DuckDB) kept beside each query's code.

The reference statements state what a query returns in plain SQL over the
input tables registered as views under their names; tests run them in DuckDB
and compare with the Spark plans.
"""

from __future__ import annotations


def with_ctes(body: str, *ctes: str, recursive: bool = False) -> str:
    """``WITH <ctes> <body>``; each cte text is one or more ``name AS (...)``."""
    parts = [c.strip().rstrip(",") for c in ctes if c.strip()]
    if not parts:
        return body.strip()
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",\n".join(parts) + "\n" + body.strip()
