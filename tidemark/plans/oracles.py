"""DuckDB statements of what jobs return, used to test the Spark jobs.

Each ``sql/<name>.sql`` file computes the expected result of the job of the
same name over the input tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("tidemark.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
