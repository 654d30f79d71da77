"""Expected-result SQL (standard SQL over the landed tables as views) stating what
some queries return; tests compare the Spark jobs with it."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
