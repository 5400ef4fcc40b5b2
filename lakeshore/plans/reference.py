"""Reference SQL kept beside each flow's queries.

Each flow package holds one ``.sql`` file per query, written for DuckDB over
the same input tables registered as views under their table names. A file
may use another query of the same package as a table by writing its name in
double braces, for example ``{{event_staging}}``; the text of that query is
placed there as a subquery. These statements state independently what each
query returns and are used to test it.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_names(package: str) -> list[str]:
    """Names of the queries that have reference SQL in ``package``."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))


def reference_sql(package: str, name: str) -> str:
    """The expanded reference SQL of query ``name`` in ``package``."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    text = text.strip().rstrip(";")
    return _INCLUDE.sub(lambda m: f"({reference_sql(package, m.group(1))})", text)
