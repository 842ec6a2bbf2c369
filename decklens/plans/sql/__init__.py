"""Reference SQL for the jobs, written independently in the DuckDB dialect.

Each ``<job>.sql`` states what the job of that name returns, over the tables
registered as views under their own names. The tests run the SQL and the Spark
job on the same tables and compare the results. ``{canonical}`` in a file
stands for the query of ``canonical_decks.sql`` (the current version of every
deck), ``{normalized}`` for ``_normalized.sql`` (every loadable record) and
``{stored_canonical}`` for ``_stored_canonical.sql`` (canonical decks rebuilt
from the five stored tables); ``{scanned_pages}`` stands for the typed records
of the readable landed pages, and ``{canonical:t}`` for the current decks
among the records of relation ``t``.
"""

from __future__ import annotations

import re
from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def reference_sql(name: str) -> str:
    """The complete reference SQL of job ``name``."""
    normalized = _text("_normalized")
    canonical = _text("_canonical").replace("{normalized}", normalized)
    stored = _text("_stored_canonical")
    text = _text(name).replace("{scanned_pages}", _text("_scanned_pages"))
    # ``{canonical:t}``: the current version of every deck among the records of relation ``t``.
    text = re.sub(
        r"\{canonical:(\w+)\}", lambda m: canonical.replace("FROM deck_records", f"FROM {m.group(1)}"), text
    )
    return (
        text.replace("{stored_canonical}", stored)
        .replace("{canonical}", canonical)
        .replace("{normalized}", normalized)
    )
