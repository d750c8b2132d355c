"""Plain-Python versions of the rules, used as independent checks.

They read the parquet files with pandas (which keeps file order) and follow
the rules row by row; containment uses exact rational arithmetic.
"""

from __future__ import annotations

import json
import math
import re
from fractions import Fraction

import pandas as pd

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def table(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/{name}.parquet")


def parse_decimal(s):
    if s is None or (isinstance(s, float) and math.isnan(s)):
        return None
    t = str(s).strip()
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def point(lon, lat):
    x, y = parse_decimal(lon), parse_decimal(lat)
    return (x, y) if x is not None and y is not None else None


def polygons(geometry: str):
    try:
        g = json.loads(geometry)
    except (TypeError, ValueError):
        return None
    if g.get("type") == "Polygon":
        return [g["coordinates"]]
    if g.get("type") == "MultiPolygon":
        return g["coordinates"]
    return None


def _edges(ring):
    n = len(ring)
    for i in range(n):
        yield ring[i], ring[(i + 1) % n]


def within(pt, polys) -> bool:
    x, y = Fraction(pt[0]), Fraction(pt[1])
    inside_any = False
    for poly in polys:
        crossings = 0
        for ring in poly:
            for a, b in _edges(ring):
                x1, y1, x2, y2 = Fraction(a[0]), Fraction(a[1]), Fraction(b[0]), Fraction(b[1])
                cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
                if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    return False
                if (y1 > y) != (y2 > y):
                    xi = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                    if x < xi:
                        crossings += 1
        if crossings % 2 == 1:
            inside_any = True
    return inside_any


class Boundaries:
    """Features with parsed polygons and bounding boxes."""

    def __init__(self, munis: pd.DataFrame):
        self.rows = []
        for rec in munis.to_dict("records"):
            polys = polygons(rec["geometry"])
            if not polys:
                continue
            xs = [v[0] for p in polys for r in p for v in r]
            ys = [v[1] for p in polys for r in p for v in r]
            if not xs:
                continue
            self.rows.append((rec, polys, min(xs), max(xs), min(ys), max(ys)))

    def containing(self, pt):
        if pt is None:
            return []
        x, y = pt
        return [rec for rec, polys, x0, x1, y0, y1 in self.rows if x0 <= x <= x1 and y0 <= y <= y1 and within(pt, polys)]


def present(v) -> bool:
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def round_half_even(v: float) -> int:
    return int(round(v))


def ppsm(price, area):
    if not present(price) or not present(area) or area == 0:
        return None
    return round_half_even(price / area)


def day_written(s):
    if s is None:
        return None
    m = re.match(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})", s) or re.fullmatch(r"([0-9]{4})([0-9]{2})([0-9]{2})", s)
    if not m:
        return None
    try:
        return pd.Timestamp(int(m.group(1)), int(m.group(2)), int(m.group(3))).date()
    except ValueError:
        return None


def first_per_id(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates(subset=["ID"], keep="first")


def quantile(values, q):
    return float(pd.Series(values, dtype="float64").quantile(q))


def exact_rows(base: str, name: str) -> list[dict]:
    """Rows as dicts with NULL (None) and NaN (float nan) kept apart."""
    import pyarrow.parquet as pq

    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def value_key(v):
    """Hashable form where NaN equals NaN and differs from NULL."""
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def first_by(rows_: list[dict], cols: list[str]) -> list[dict]:
    seen, out = set(), []
    for r in rows_:
        k = tuple(value_key(r[c]) for c in cols)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out
