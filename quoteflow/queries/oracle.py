"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``{name}.sql`` beside this module reads the input tables as views named
after them.  ``{other}`` inside a file stands for the text of ``other.sql``,
so queries built on silver or bars reuse those definitions.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"\{([a-z0-9_]+)\}")


def _expand(name: str, seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"circular reference in {name}.sql")
    text = (_HERE / f"{name}.sql").read_text()
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _REF.sub(lambda m: _expand(m.group(1), seen + (name,)), body)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the input tables."""
    return {p.stem: _expand(p.stem) for p in sorted(_HERE.glob("*.sql"))}
