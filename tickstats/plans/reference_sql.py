"""Reference SQL (DuckDB dialect) stating what several jobs return, over views named like
the landed tables. The test suite runs each statement next to its Spark job and compares
the results; it is a specification, not an execution path."""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
# Statements that are building blocks of others, not results of a job.
HELPERS = ("clean_ticks", "usable_zscore_messages", "usable_stats_messages", "classified_quotes")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in HELPERS)


def load(name: str) -> str:
    """The statement for ``name`` with the statements it names as ``{other}`` inlined."""
    text = "\n".join(line for line in (HERE / f"{name}.sql").read_text().splitlines() if not line.startswith("--"))

    def inline(match: re.Match) -> str:
        other = match.group(1)
        return load(other) if (HERE / f"{other}.sql").exists() else match.group(0)

    return re.sub(r"\{([a-z_]+)\}", inline, text)
