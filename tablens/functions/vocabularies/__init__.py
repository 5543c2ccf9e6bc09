"""Default word lists of the vocabulary detectors, one entry per line (New York city data)."""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def load(name: str) -> tuple[str, ...]:
    """The entries of ``<name>.txt``, in file order, exactly as written."""
    text = resources.files(__package__).joinpath(f"{name}.txt").read_text(encoding="utf-8")
    return tuple(line for line in text.split("\n") if line)
