"""Helpers to compare a Spark result with a reference result.

Rows are compared as multisets after normalising values: floats within a
relative tolerance, timestamps as UTC instants, lists and maps element-wise.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Any

REL_TOL = 1e-6
ABS_TOL = 1e-6


def _norm(value: Any) -> Any:
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", value.astimezone(dt.timezone.utc).isoformat())
    if isinstance(value, dict):
        return ("map", tuple(sorted((str(k), _norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    return value


def _key(row: Sequence[Any]) -> tuple:
    """A coarse key: floats rounded so that near-equal rows sort together."""
    out = []
    for v in row:
        if isinstance(v, tuple) and v and v[0] == "f":
            out.append(("f", float(f"{v[1]:.4g}")))
        else:
            out.append(repr(v))
    return tuple(out)


def _close(a: Any, b: Any) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]) -> list[str]:
    """Differences between two row collections; empty when they match."""
    left = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    problems: list[str] = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
        lc, rc = Counter(map(repr, left)), Counter(map(repr, right))
        problems += [f"only actual: {r}" for r in list((lc - rc).elements())[:5]]
        problems += [f"only expected: {r}" for r in list((rc - lc).elements())[:5]]
        return problems
    for a, b in zip(left, right):
        if not _close(a, b):
            problems.append(f"actual {a}\n expected {b}")
            if len(problems) >= 5:
                break
    return problems
