"""Plain-SQL statements of what some reports compute, as an independent check.

Each `sql/<report>.sql` file states one report over the raw exports
registered as views under their table names (`parties`, `movements`,
`receivables`, `allowlists`, `profile_store`). The statements use only
portable SQL, so any engine holding the same tables can run them, and the
test suite compares their results with the Spark jobs of the same name.

A statement that starts with a `-- reads: a, b` line reads the results of
other reports as if they were tables: `statement` puts those reports in
front of it as common table expressions of the same names.
"""

from __future__ import annotations

from importlib import resources

_READS = "-- reads:"


def _text(report: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{report}.sql").read_text(encoding="utf-8")


def reads(report: str) -> list[str]:
    """Reports a statement reads as tables, from its `-- reads:` line."""
    first = _text(report).lstrip().splitlines()[0]
    if not first.startswith(_READS):
        return []
    return [r.strip() for r in first[len(_READS):].split(",") if r.strip()]


def statement(report: str) -> str:
    """The SQL text of a report, with the reports it reads in front of it."""
    body = _text(report)
    wanted = reads(report)
    if not wanted:
        return body
    ctes = ",\n".join(f"{r} AS (\n{statement(r).rstrip()}\n)" for r in wanted)
    return f"WITH {ctes}\nSELECT * FROM (\n{body.rstrip()}\n) AS {report}_result\n"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql"))
