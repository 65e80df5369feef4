"""Reference SQL for DuckDB, one file per job in ``sql/``.

Each file states, over the stored tables registered as views under their own
names, what a job returns with its default parameters. They are written in a
different shape from the Spark plans (slices joined on symbol, exact integer
rounding) so that a test comparing the two checks the semantics, not the
plan.
"""

from __future__ import annotations

import re
from importlib.resources import files


def reference_sql(name: str) -> str:
    """A job's statement; where it reads ``(@other)``, the statement of that job stands in."""
    text = files("closingbell.plans").joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\(@(\w+)\)", lambda found: f"(\n{reference_sql(found[1])}\n)", text)


def available() -> list[str]:
    folder = files("closingbell.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
