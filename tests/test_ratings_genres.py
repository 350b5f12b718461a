"""Rating and genre questions against the check SQL at sf0.01."""

import pytest

from cinelake import queries
from cinelake.plans import genres, ratings
from tests.oracle import assert_same

CASES = [
    ("rating_hist", ratings.RATING_HIST_SQL),
    ("rating_describe", ratings.RATING_DESCRIBE_SQL),
    ("rating_top", ratings.RATING_TOP_SQL),
    ("rating_bottom", ratings.RATING_BOTTOM_SQL),
    ("rating_box_by_type", ratings.RATING_BOX_BY_TYPE_SQL),
    ("country_rating_rows", ratings.COUNTRY_RATING_ROWS_SQL),
    ("rating_median_by_country", ratings.RATING_MEDIAN_BY_COUNTRY_SQL),
    ("rating_box_by_country", ratings.RATING_BOX_BY_COUNTRY_SQL),
    ("rating_box_by_decade", ratings.RATING_BOX_BY_DECADE_SQL),
    ("rating_by_year", ratings.RATING_BY_YEAR_SQL),
    ("rating_by_runtime", ratings.RATING_BY_RUNTIME_SQL),
    ("rating_sources_compare", ratings.RATING_SOURCES_COMPARE_SQL),
    ("rating_sources_box", ratings.RATING_SOURCES_BOX_SQL),
    ("genre_titles", genres.GENRE_TITLES_MART_SQL),
    ("genres_by_type", genres.GENRES_BY_TYPE_SQL),
    ("top_countries", genres.TOP_COUNTRIES_SQL),
    ("genre_share_by_country", genres.GENRE_SHARE_BY_COUNTRY_SQL),
    ("genre_mean_share", genres.GENRE_MEAN_SHARE_SQL),
    ("country_specialisation", genres.COUNTRY_SPECIALISATION_SQL),
    ("rating_median_by_genre", genres.RATING_MEDIAN_BY_GENRE_SQL),
    ("rating_box_by_genre", genres.RATING_BOX_BY_GENRE_SQL),
    ("genre_rank_ends", genres.GENRE_RANK_ENDS_SQL),
    ("genre_share_by_year", genres.GENRE_SHARE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, root, oracle, name, sql):
    assert_same(getattr(queries, name)(spark, root), oracle, sql)


def test_rating_top_empty_types(spark, root):
    assert queries.rating_top(spark, root, types=[]).count() == 0


def test_quantiles_approx_within_rank_error(spark, root, oracle):
    from tests.oracle import with_titles
    got = {r.Type: r for r in queries.rating_quantiles_approx(spark, root).collect()}
    _, rows = oracle.rows(with_titles("SELECT Type, list_sort(list(IMDBRating)) FROM titles GROUP BY Type"))
    for typ, values in rows:
        n = len(values)
        r = got[typ]
        assert r.n == n
        assert r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in values
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
