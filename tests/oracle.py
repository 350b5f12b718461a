"""Compare a Spark result with check SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os

import duckdb

from cinelake.plans.titles import TITLES_SQL

TABLES = [
    "title_basics", "title_ratings", "name_basics", "title_principals", "enrichment",
    "find_responses", "detail_responses", "countries", "languages",
]


def with_titles(sql: str) -> str:
    """Wrap a question's SQL so it can read ``titles`` built by the check SQL."""
    return f"WITH titles AS ({TITLES_SQL}) SELECT * FROM ({sql})"


class Oracle:
    def __init__(self, root: str):
        self.con = duckdb.connect()
        for t in TABLES:
            path = os.path.join(root, f"{t}.parquet")
            self.con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql: str) -> tuple[list[str], list[tuple]]:
        cur = self.con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, oracle: Oracle, sql: str, wrap_titles: bool = True, ordered: bool = False):
    """Rows of ``spark_df`` equal the rows of ``sql`` (as a multiset unless ``ordered``)."""
    cols, expected = oracle.rows(with_titles(sql) if wrap_titles else sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(x) for x in r) for r in got_rows]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e), f"row differs:\n spark  {g}\n oracle {e}"
