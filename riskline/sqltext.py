"""Assembling SQL statements from named common table expressions.

The operator modules keep plain-SQL statements of what each table holds,
written against the raw input tables; they serve as independent checks of
the DataFrame code. This helper joins their shared parts.
"""

from __future__ import annotations


def compose(*ctes: str, select: str) -> str:
    """``WITH cte1, cte2, ... select``."""
    body = ",".join(c.strip("\n") for c in ctes)
    return f"WITH {body}\n{select}"
