"""Reference SQL for DuckDB that states what a job returns, used to test the Spark jobs.

Each ``<name>.sql`` file in the package holds one job's reference query. Files that read the
transactions fact get the fact's definition (``transactions_fact.sql``) prepended as common
table expressions, so they can select from ``t``, ``proc`` and ``merch``. Files whose first
line is ``-- standalone`` are complete statements on their own.
"""

from __future__ import annotations

import re
from importlib import resources
from pathlib import Path

PACKAGE_ROOT = Path(str(resources.files("conflux")))
FACT_FILE = PACKAGE_ROOT / "operators" / "transactions_fact.sql"


def _find(name: str) -> Path:
    matches = sorted(PACKAGE_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(f"no reference SQL named {name!r}")
    return matches[0]


def available() -> list[str]:
    return sorted(p.stem for p in PACKAGE_ROOT.rglob("*.sql") if p != FACT_FILE)


def _body(name: str) -> str:
    """A file's query with ``{{other}}`` replaced by the query of ``other.sql``."""
    text = _find(name).read_text()
    for match in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + match + "}}", _body(match).strip())
    return text


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for ``name`` over the six raw tables as views."""
    body = _body(name)
    if body.lstrip().startswith("-- standalone"):
        return body
    fact = FACT_FILE.read_text()
    return f"WITH {fact.strip()},\n__result AS (\n{body.strip()}\n)\nSELECT * FROM __result"
