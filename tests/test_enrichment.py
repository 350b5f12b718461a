"""Enrichment questions against the check SQL, plus idempotence and edge cases."""

import pytest

from cinelake import queries
from cinelake.plans import enrichment
from cinelake.schemas import DETAIL_BODY, FIND_BODY
from cinelake.sources.tables import Sources
from tests.oracle import Oracle, assert_same

CASES = [
    ("normalise_responses", enrichment.NORMALISE_RESPONSES_SQL),
    ("response_quarantine", enrichment.RESPONSE_QUARANTINE_SQL),
    ("request_manifest", enrichment.REQUEST_MANIFEST_SQL),
    ("enrichment_work_list", enrichment.ENRICHMENT_WORK_LIST_SQL),
    ("enrichment_upsert", enrichment.ENRICHMENT_UPSERT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, root, oracle, name, sql):
    assert_same(getattr(queries, name)(spark, root), oracle, sql, wrap_titles=False)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql_odd(spark, odd_root, name, sql):
    assert_same(getattr(queries, name)(spark, odd_root), Oracle(odd_root), sql, wrap_titles=False)


def test_upsert_is_idempotent(spark, root):
    from cinelake.sources.tables import Sources
    src = Sources(spark, root)
    once = enrichment.enrichment_upsert(src.enrichment, src.find_responses, src.detail_responses)
    twice = enrichment.enrichment_upsert(once, src.find_responses, src.detail_responses)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.select("tconst").distinct().count() == once.count()


def test_work_list_report(spark, root):
    wl = queries.enrichment_work_list(spark, root)
    rep = queries.enrichment_work_report(spark, root).collect()[0]
    assert rep.n == wl.count()
    assert rep.estimated_seconds == round(2 * rep.n / 30)


def test_work_list_floor(spark, root):
    low = queries.enrichment_work_list(spark, root, min_votes=5).count()
    assert low == queries.enrichment_work_list(spark, root, min_votes=100).count()


def test_normalise_rules_on_inline_rows(spark):
    from datetime import datetime
    from cinelake.schemas import DETAIL_RESPONSES, FIND_RESPONSES
    t0, t1, t2 = datetime(2026, 3, 1, 0, 0), datetime(2026, 3, 1, 1, 0), datetime(2026, 3, 1, 2, 0)
    # made-up answers for the test: tt1 retried (older 500, newer movie), tt2 resolved as tv with a
    # failing details call, tt3 with an empty result, tt4 with a cut-off body only, tt5 with no details
    find = spark.createDataFrame([
        (1, "tt1", 500, t0, t0, '{"status_code": 11}'),
        (2, "tt1", 200, t1, t1, '{"movie_results": [{"id": 7}], "tv_results": [{"id": 9}]}'),
        (2, "tt1", 200, t1, t1, '{"movie_results": [{"id": 7}], "tv_results": [{"id": 9}]}'),
        (3, "tt2", 200, t0, t2, '{"movie_results": [], "tv_results": [{"id": 4}]}'),
        (4, "tt3", 200, t0, t0, '{"movie_results": [], "tv_results": [], "tv_episode_results": []}'),
        (5, "tt4", 200, t0, t0, '{"movie_results": [{"id"'),
        (6, "tt5", 200, t0, t0, '{"movie_results": [{"id": 1}]}'),
        (7, "tt1", 429, t2, t2, '{"status_code": 25}'),
    ], FIND_RESPONSES)
    detail = spark.createDataFrame([
        (11, "tt1", "movie", 7, 200, t1, t1,
         '{"original_language": "en", "origin_country": ["US"], "budget": 10, "revenue": 20,'
         ' "vote_count": 3, "vote_average": 6.5}'),
        (12, "tt1", "tv", 9, 200, t1, t1, '{"original_language": "fr"}'),
        (13, "tt2", "tv", 4, 404, t1, t1, '{"status_code": 34}'),
        (14, "tt1", "movie", 7, 200, t0, t2, '{"original_language": "de"}'),
    ], DETAIL_RESPONSES)
    rows = {r.tconst: r for r in enrichment.normalise_responses(find, detail).collect()}
    assert set(rows) == {"tt1", "tt2", "tt3"}
    assert rows["tt1"].originalLanguage == "en" and rows["tt1"].originCountry == ["US"]
    assert rows["tt1"].Budget == 10 and abs(rows["tt1"].TMDBRating - 6.5) < 1e-6
    assert rows["tt2"].originalLanguage is None and rows["tt2"].originCountry == []
    assert rows["tt3"].originCountry == [] and rows["tt3"].Budget is None
    quarantine = {(r.source, r.response_id): r.reason
                  for r in enrichment.response_quarantine(find, detail).collect()}
    assert quarantine == {("find", 5): "bad_json", ("find", 7): "rate_limited"}


def test_complete_objects(spark):
    # made-up bodies, some deliberately corrupted
    bodies = {
        '{"a": 1}': True, ' \n{"a": 1}\n': True, '{"a": 1, "a": 2}': True, "{}": True, '\t{"a": {"b": []}}': True,
        '{"a": 1} junk}': False, '{"a": 1}}': False, '{"a": 1}{"b": 2}': False, '{"a": 1}],[{"b": 2}': False,
        '{"a": 1}, {"b": 2}': False, '{"a": 1}, "b": {}': False, '{"a": [1, 2': False, "[1]": False, "": False, "1": False,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.ok for r in df.select("body", enrichment.is_complete_object(df.body).alias("ok")).collect()}
    assert got == bodies


def test_resumed_enrichment_starts_from_the_written_table(spark, small_root, tmp_path):
    from cinelake.sources.tables import Sources
    first = {tuple(r) for r in queries.enrichment_resume(spark, small_root, str(tmp_path)).collect()}
    again = {tuple(r) for r in queries.enrichment_resume(spark, small_root, str(tmp_path)).collect()}
    assert first == again
    before = {r.tconst for r in queries.enrichment_work_list(spark, small_root).collect()}
    missing = {t for t, _, reason in first if reason == "missing"}
    filled = {r.tconst for r in queries.normalise_responses(spark, small_root).collect()}
    assert missing == before - filled
    assert {r for _, _, r in first} <= {"missing", "empty"} and Sources(spark, small_root).enrichment.count()


def test_slimmed_answers_give_the_same_entries(spark, root):
    src = Sources(spark, root)
    find, detail = enrichment.slimmed(src.find_responses, FIND_BODY), enrichment.slimmed(src.detail_responses, DETAIL_BODY)
    assert (find.schema.names, detail.schema.names) == (src.find_responses.columns, src.detail_responses.columns)
    lengths = [rows.where("http_status = 200").selectExpr("avg(length(body))").first()[0] for rows in (detail, src.detail_responses)]
    assert lengths[0] < 0.5 * lengths[1]
    found = [sorted(map(repr, enrichment.normalise_responses(*answers).collect()))
             for answers in ((find, detail), (src.find_responses, src.detail_responses))]
    assert found[0] == found[1] and len(found[0]) > 0
