"""Reference SQL (DuckDB dialect, tables as views under their names) for the queries SQL can state exactly."""

from __future__ import annotations

from importlib import resources


def names() -> list:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
