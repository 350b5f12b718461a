"""Histogram binning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vote-count ranges of the catalogue: right-closed, left-open edges and their labels.
VOTE_EDGES = [100, 1000, 2000, 3000, 4000, 5000, 10000, 15000, 20000, 25000]
VOTE_LABELS = [
    "100-1000", "1000-2000", "2000-3000", "3000-4000", "4000-5000",
    "5000-10000", "10000-15000", "15000-20000", "20000-25000", ">25k",
]


def floor_bin(c: Column | str, width: float, cast: str = "int") -> Column:
    """Start of the fixed-width bin holding ``c``: floor(c / width) * width."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast(cast)


def vote_bin(c: Column | str) -> Column:
    """1-based index of the right-closed vote range holding ``c``; null when in none.

    Exactly 100 votes falls in no range (the first range is open on the left).
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    uppers = VOTE_EDGES[1:] + [None]
    for i, (lo, hi) in enumerate(zip(VOTE_EDGES, uppers), start=1):
        cond = (c > F.lit(lo)) if hi is None else ((c > F.lit(lo)) & (c <= F.lit(hi)))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def vote_label(bin_order: Column | str) -> Column:
    b = F.col(bin_order) if isinstance(bin_order, str) else bin_order
    return F.element_at(F.array(*[F.lit(x) for x in VOTE_LABELS]), b)
