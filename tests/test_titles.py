"""The canonical titles table and its building blocks against the check SQL."""

import pytest

from cinelake import queries
from cinelake.plans import titles
from cinelake.sources.tables import Sources
from tests.oracle import assert_same


def test_build_titles(spark, root, oracle):
    assert_same(queries.build_titles(spark, root), oracle, titles.TITLES_SQL, wrap_titles=False)


def test_people_credits(spark, root, oracle):
    assert_same(queries.people_credits(spark, root), oracle, titles.PEOPLE_CREDITS_SQL, wrap_titles=False)


def test_title_type_audit(spark, root, oracle):
    assert_same(queries.title_type_audit(spark, root), oracle, titles.TITLE_TYPE_AUDIT_SQL, wrap_titles=False)


def test_audit_kept_matches_titles(spark, root):
    kept = sum(r.n for r in queries.title_type_audit(spark, root).collect() if r.outcome == "kept")
    assert kept == queries.build_titles(spark, root).count()


def test_column_profile(spark, root, oracle):
    assert_same(queries.column_profile(spark, root), oracle, titles.COLUMN_PROFILE_SQL)


def test_build_titles_odd(spark, odd_root):
    from tests.oracle import Oracle
    assert_same(queries.build_titles(spark, odd_root), Oracle(odd_root), titles.TITLES_SQL, wrap_titles=False)


@pytest.mark.parametrize("limits", [(10000, None), (100, 10000)])
def test_stored_movies_are_those_of_the_wide_table(spark, root, limits):
    src, (least, below) = Sources(spark, root), limits
    every = titles.build_titles(src).filter(f"Type = 'Movies' AND IMDBVotes >= {least} AND IMDBVotes < {below or 1 << 40}")
    found = [sorted(map(repr, rows.collect())) for rows in (titles.stored_movies(src, least, below), every)]
    assert found[0] == found[1] and len(found[0]) > 0
