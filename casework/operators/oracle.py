"""Independent DuckDB SQL for queries whose result SQL can state, used to test the Spark
jobs. Each statement lives in a ``.sql`` file named after the query, beside the code that
computes it (batch operators here, streaming jobs in ``casework/streaming``); tables are
referenced as views named after the input tables."""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")

#: Stands in the statements for the query that lists the national holidays.
_HOLIDAYS = "{national_holidays}"


def statements(folder: Path) -> dict[str, str]:
    """The statements of a folder by name, complete with what they share."""
    holidays = (Path(__file__).parent.parent / "functions" / "national_holidays.sql").read_text()
    return {p.stem: p.read_text().replace(_HOLIDAYS, f"\n{holidays}") for p in sorted(folder.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = {name: text for folder in _FOLDERS for name, text in statements(folder).items()}
