"""Reference SQL for DuckDB that states what several queries return.

The statements live as ``.sql`` files beside the operators
(``newsmeter/operators/sql``).  A few build on others: ``{daily_mentions}``,
``{rolling_totals}`` and ``{mention_stats}`` inside a statement are replaced
by those statements.  Tests run each statement over the same tables,
registered as views under their names, and compare it with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"
_BASES = ("daily_mentions", "rolling_totals", "mention_stats")


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _body(text: str) -> str:
    """The statement without its leading comment lines."""
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def statement(name: str) -> str:
    text = _body(_raw(name))
    for base in _BASES:
        token = "{" + base + "}"
        if token in text:
            text = text.replace(token, statement(base))
    return text


def oracle_queries() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
