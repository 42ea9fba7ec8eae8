"""Statements of ``exhibits_expected.sql``: what each named job returns, as DuckDB SQL.

The file holds one block per relation, headed ``-- name: <relation>``. A block may
read the source tables and any earlier block; ``statement(name)`` returns a
runnable query with the earlier blocks as common table expressions.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_FILE = Path(__file__).with_name("exhibits_expected.sql")
_HEADER = "-- name:"


@lru_cache(maxsize=1)
def blocks() -> dict[str, str]:
    """Relation name -> its SELECT, in file order."""
    out: dict[str, str] = {}
    name, lines = None, []
    for line in _FILE.read_text().splitlines():
        if line.startswith(_HEADER):
            if name:
                out[name] = "\n".join(lines).strip()
            name, lines = line[len(_HEADER):].strip(), []
        elif name is not None and not line.startswith("--"):
            lines.append(line)
    if name:
        out[name] = "\n".join(lines).strip()
    return out


def statement(name: str) -> str:
    """A self-contained query for relation ``name``."""
    all_blocks = blocks()
    if name not in all_blocks:
        raise KeyError(name)
    before = []
    for n, sql in all_blocks.items():
        if n == name:
            break
        before.append(f"{n} as (\n{sql}\n)")
    body = all_blocks[name]
    return (f"with {', '.join(before)}\n" if before else "") + f"select * from (\n{body}\n) result"


def names() -> list[str]:
    return list(blocks())
