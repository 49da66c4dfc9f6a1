"""Straightforward Python versions of the sensor and hot-item queries, for comparison."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal


def reading_key(row):
    t = row[2]
    rank = 0 if t is None else (2 if math.isnan(t) else 1)
    return (row[1], rank, 0.0 if rank != 1 else t)


def by_sensor(rows):
    out = defaultdict(list)
    for row in rows:
        out[row[0]].append(row)
    for k in out:
        out[k].sort(key=reading_key)
    return out


def valid(t):
    return t is not None and not math.isnan(t)


def rows_count_avg(rows, preceding=2):
    out = []
    for lst in by_sensor(rows).values():
        for i, row in enumerate(lst):
            frame = lst[max(0, i - preceding) : i + 1]
            vals = [f[2] for f in frame if f[2] is not None]
            avg = None if not vals else (float("nan") if any(math.isnan(v) for v in vals) else sum(vals) / len(vals))
            out.append((row[0], row[1], row[2], len(frame), avg))
    return out


def changelogs(rows):
    counts, avgs, tops = [], [], []
    for k, lst in by_sensor(rows).items():
        n = len(lst)
        counts += [(True, k, i) for i in range(1, n + 1)] + [(False, k, i) for i in range(1, n)]
        total, prev, top = Decimal(0), None, []
        for i, v in enumerate(r[2] for r in lst if valid(r[2])):
            total += Decimal(repr(v))
            new = total / (i + 1)
            if prev is None:
                avgs.append((True, k, float(new)))
            elif new != prev:
                avgs += [(False, k, float(prev)), (True, k, float(new))]
            prev = new
            old, top = list(top), sorted(top + [v], reverse=True)[:2]
            for rank in (0, 1):
                o = old[rank] if rank < len(old) else None
                nw = top[rank] if rank < len(top) else None
                if nw is not None and o != nw:
                    if o is not None:
                        tops.append((False, k, o, rank + 1))
                    tops.append((True, k, nw, rank + 1))
    return counts, avgs, tops


def sliding_counts(keyed_times, size, slide):
    """``[(key, ts)]`` -> Counter of (key, window_end_seconds)."""
    out = Counter()
    for key, ts in keyed_times:
        k = math.ceil((ts - size + 1) / slide)
        while k * slide <= ts:
            out[(key, k * slide + size)] += 1
            k += 1
    return out
