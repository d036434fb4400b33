"""Reference SQL texts kept beside the query code, as independent checks.

Each `<name>.sql` file in this folder states what the query of the same name
returns, in plain SQL over the warehouse tables (run by DuckDB in the tests).
A file may embed another one as `{{other_name}}`, used as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_names(folder: Path = _HERE) -> list[str]:
    return sorted(p.stem for p in folder.glob("*.sql"))


def reference_sql(name: str, folder: Path = _HERE) -> str:
    """The SQL text `name`, with embedded texts expanded."""
    text = (folder / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1), folder), text)
