"""Catalogue basics against the check SQL at sf0.01."""

import pytest

from cinelake import queries
from cinelake.plans import basics
from tests.oracle import assert_same

CASES = [
    ("catalogue_excerpt", basics.CATALOGUE_EXCERPT_SQL),
    ("title_mix", basics.TITLE_MIX_SQL),
    ("titles_per_year", basics.TITLES_PER_YEAR_SQL),
    ("titles_by_country", basics.TITLES_BY_COUNTRY_SQL),
    ("titles_by_language", basics.TITLES_BY_LANGUAGE_SQL),
    ("origin_coverage", basics.ORIGIN_COVERAGE_SQL),
    ("vote_slider", basics.VOTE_SLIDER_SQL),
    ("vote_bins", basics.VOTE_BINS_SQL),
    ("vote_bin_type_share", basics.VOTE_BIN_TYPE_SHARE_SQL),
    ("palette_slots", basics.PALETTE_SLOTS_SQL),
    ("runtime_hist", basics.RUNTIME_HIST_SQL),
    ("runtime_mean_by_year", basics.RUNTIME_MEAN_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, root, oracle, name, sql):
    assert_same(getattr(queries, name)(spark, root), oracle, sql)


def test_title_mix_shares_sum_to_one(spark, root):
    rows = queries.title_mix(spark, root, min_votes=5000).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9


def test_title_mix_empty_when_nothing_qualifies(spark, root):
    assert queries.title_mix(spark, root, min_votes=10**12).count() == 0
