"""Plain-SQL statements of the catalog rules, used to test the Spark plans.

``catalog_rules.sql`` holds the shared common table expressions; a query's
statement is those CTEs followed by its own final ``SELECT``.
"""

from __future__ import annotations

from importlib.resources import files


def rules_query(final_select: str) -> str:
    """The shared rule CTEs followed by ``final_select``."""
    return files(__package__).joinpath("catalog_rules.sql").read_text(encoding="utf-8") + final_select + "\n"
