"""Reference SQL of the jobs, kept as ``sql/<job>.sql`` beside the job code.

Each file states in plain SQL (DuckDB dialect, over the raw tables as views
under their own names) what its job returns, as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("loanlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    folder = resources.files("loanlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
