"""Plain-Python statements of the JSON reading rules, for brute-force checks."""

from __future__ import annotations

import json
import math
import re

PRICES = ["c", "d", "dp", "h", "l", "o", "pc"]
_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def load_object(text):
    """The parsed dict when ``text`` is one JSON object (NaN tokens allowed)."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_double(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def as_whole(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and _INT.match(v):
        return int(v)
    x = as_double(v)
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    r = math.floor(abs(x) + 0.5)
    return int(r if x >= 0 else -r)


def quote_from(obj, symbol=None, fetched_at=None, from_body=False):
    row = [as_double(obj.get(k)) for k in PRICES] + [as_whole(obj.get("t"))]
    if from_body:
        sym = obj.get("symbol")
        row += [sym if isinstance(sym, str) else None, as_whole(obj.get("fetched_at"))]
    else:
        row += [symbol, fetched_at]
    return tuple(row)
