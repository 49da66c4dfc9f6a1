"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from decimal import Decimal


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def bag(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm(v, places) for v in r) for r in rows)


def spark_bag(df, columns=None, places: int = 6) -> Counter:
    cols = columns or df.columns
    return bag([tuple(r[c] for c in cols) for r in df.select(*cols).collect()], places)


def assert_same_bag(got: Counter, want: Counter, what: str = ""):
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{what}: {sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}")


def assert_close_rows(got_rows, want_rows, what: str = "", rel: float = 1e-9):
    """Multisets equal, floats compared with a relative tolerance."""

    def split(rows):
        groups = {}
        for r in rows:
            exact = tuple(v for v in r if not isinstance(v, float))
            floats = tuple(v for v in r if isinstance(v, float))
            groups.setdefault(exact, []).append(floats)
        return {k: sorted(v) for k, v in groups.items()}

    g, w = split(got_rows), split(want_rows)
    assert g.keys() == w.keys(), f"{what}: keys differ {list(set(g) ^ set(w))[:5]}"
    for k in g:
        assert len(g[k]) == len(w[k]), f"{what}: {k} has {len(g[k])} rows, want {len(w[k])}"
        for a, b in zip(g[k], w[k]):
            assert all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(a, b)), f"{what}: {k} {a} vs {b}"
