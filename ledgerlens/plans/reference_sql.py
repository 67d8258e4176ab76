"""Reference SQL for the named jobs, used to test them against an independent engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, over the
input tables registered as views under their own names) what one job
returns.  A file may use the results of other files as if they were tables;
its first line then reads ``-- uses: a, b``.  ``reference_sql(name)``
inlines those as common table expressions, so every assembled statement runs
on its own.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _uses(name: str) -> list[str]:
    for line in _body(name).splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def _ordered(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _ordered(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The complete statement for ``name`` with its dependencies inlined."""
    deps: list[str] = []
    _ordered(name, deps)
    body = _body(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS {name}_result"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
