"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<job>.sql`` file reads the data folder's tables as views named after them.
A placeholder ``@@<list>@@`` stands for a default vocabulary as a quoted SQL list,
``@@<list>_lower@@`` for the same list lower-cased, and ``@@website@@`` for the test of a lower-cased
cell ``lv`` for a web address.
"""

from __future__ import annotations

import re
from importlib import resources

from tablens.functions.vocabularies import load as load_vocabulary


WEBSITE = r"""list_bool_or([
    regexp_matches(lv, prefix || '\.[^\t\n\x0B\f\r ][^\t\n\x0B\f\r ]')
    for prefix in ['www\.[a-z0-9]+(-+[a-z0-9]+)*', '^https?://[a-z0-9]+(-+[a-z0-9]+)*', 'https?://[a-z0-9]+']])"""


def _quoted(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def _fill(match: re.Match) -> str:
    name = match.group(1)
    if name == "website":
        return WEBSITE
    if name.endswith("_lower"):
        return _quoted(sorted({w.lower() for w in load_vocabulary(name[: -len("_lower")])}))
    return _quoted(load_vocabulary(name))


def load(name: str) -> str:
    """The text of ``<name>.sql`` with vocabulary placeholders filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"@@([a-z_]+)@@", _fill, text)
