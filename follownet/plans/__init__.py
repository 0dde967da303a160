"""End-to-end jobs: each reads a table folder and returns its result DataFrame.

Next to the job modules lie ``.sql`` files: independent formulations of what
several jobs return, in plain SQL over the raw tables registered as views
under their own names. The tests run them in DuckDB and compare. A line
``-- include NAME`` pulls in the shared definitions of ``NAME.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` with its includes expanded."""
    lines = []
    for line in (_HERE / f"{name}.sql").read_text().splitlines():
        if line.startswith("-- include "):
            lines.append(reference_sql(line.split()[-1]).rstrip().rstrip(";"))
        else:
            lines.append(line)
    return "\n".join(lines)


def reference_sql_names() -> list[str]:
    """Names of the complete queries (the shared view files are excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_views"))
