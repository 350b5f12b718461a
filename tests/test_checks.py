"""Source checks, the preview of a refresh, the exchange files and the ranking of surprising movies."""

import ast

import pytest

from cinelake import queries
from cinelake.plans import checks, jobs
from cinelake.plans.titles import build_titles
from cinelake.sources.exchange import read_exchange, write_exchange
from cinelake.sources.tables import Sources
from tests.oracle import Oracle, assert_same

UNKNOWN_REFERENCES_SQL = """
SELECT 'title_ratings' AS source, tconst AS id, 'tconst' AS column_name, tconst AS value, 'unknown title' AS reason
FROM title_ratings WHERE tconst NOT IN (SELECT tconst FROM title_basics)
UNION ALL SELECT 'enrichment', tconst, 'tconst', tconst, 'unknown title' FROM enrichment
WHERE tconst NOT IN (SELECT tconst FROM title_basics)
UNION ALL SELECT 'title_principals', tconst, 'tconst', tconst, 'unknown title' FROM title_principals
WHERE tconst NOT IN (SELECT tconst FROM title_basics)
UNION ALL SELECT 'title_principals', tconst, 'nconst', nconst, 'unknown person' FROM title_principals
WHERE nconst NOT IN (SELECT nconst FROM name_basics)
"""


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_quarantine_lists_unknown_references_and_keeps_titles(spark, request, scale):
    root = request.getfixturevalue(scale)
    src = Sources(spark, root)
    found = checks.source_quarantine(src)
    references = found.where("reason LIKE 'unknown%'").drop("ordering")
    assert_same(references, Oracle(root), UNKNOWN_REFERENCES_SQL, wrap_titles=False)
    bad = found.where("source = 'title_principals'").selectExpr("id AS tconst", "ordering").distinct()
    clean = src.replace(title_principals=src.title_principals.join(bad, ["tconst", "ordering"], "left_anti"))
    assert build_titles(clean).exceptAll(build_titles(src)).count() == 0 == build_titles(src).exceptAll(build_titles(clean)).count()


def test_quarantine_reasons(spark, small_root):
    # Made-up titles and people with one fault each.
    basics = Sources(spark, small_root).title_basics.limit(0)
    row = {name: None for name in basics.columns}
    titles = [row | {"tconst": "t1", "titleType": "hologram", "startYear": "\\N"}, row | {"tconst": "t2", "titleType": "movie", "runtimeMinutes": "Reality-TV", "endYear": "1 "},
              row | {"tconst": "t3", "titleType": "video", "startYear": "-5"}]
    people = Sources(spark, small_root).name_basics.limit(0)
    none = {name: Sources(spark, small_root).table(name).limit(0) for name in ("title_ratings", "title_principals", "enrichment")}
    src = Sources(spark, small_root).replace(
        title_basics=spark.createDataFrame([tuple(t[c] for c in basics.columns) for t in titles], basics.schema),
        name_basics=spark.createDataFrame([tuple({"nconst": n, "primaryName": v}.get(c) for c in people.columns) for n, v in [("n1", "\\N"), ("n2", None), ("n3", "")]], people.schema),
        **none)
    assert {(r.id, r.column_name, r.value, r.reason) for r in checks.source_quarantine(src).collect()} == {
        ("t1", "titleType", "hologram", "unmapped type"), ("t2", "runtimeMinutes", "Reality-TV", "not a number"),
        ("t2", "endYear", "1 ", "not a number"), ("n1", "primaryName", "\\N", "no name"), ("n2", "primaryName", None, "no name")}


def test_refresh_changes_equal_a_comparison_of_both_catalogues(spark, small_root, tmp_path):
    src = Sources(spark, small_root)
    refreshed = src.replace(enrichment=jobs.upsert_enrichment(src, jobs.TableWriter(spark, str(tmp_path))))
    columns = ["OriginalLanguage", "OriginCountry", "Budget", "Revenue", "TMDBVotes", "TMDBRating"]
    old, new = ({r.tconst: r for r in build_titles(s).collect()} for s in (src, refreshed))
    want = {}
    for key, row in old.items():
        kinds = {"gained": [], "lost": [], "revised": []}
        for c in sorted(columns):
            before, after = (None if x == [] else x for x in (row[c], new[key][c]))
            if before != after:
                kinds["gained" if before is None else "lost" if after is None else "revised"].append(c)
        if any(kinds.values()):
            want[key] = tuple(kinds.values())
    got = {r.tconst: (r.gained, r.lost, r.revised) for r in checks.refresh_changes(src).collect()}
    assert got == want and want
    assert checks.refresh_changes(refreshed).count() == 0


def test_exchange_files_lose_nothing(spark, small_root, tmp_path):
    # Made-up texts with everything that separates, quotes or escapes.
    texts = [None, "", " ", "\\N", "\\\\N", "a\tb\\tc", "x\r\ny\\n ", "None", "['a', None]", "O'Brien\\", "\\'", "\\x27", ", ", "é́日本", "\"q\" "]
    lists = [None, [], [""], [None], ["None", None, "'", "', '", "\\", "]"], texts]
    rows = [(i, t, lists[i % len(lists)], x) for i, (t, x) in enumerate(zip(texts, [0.1, 1e300, None, -0.0, 1 / 3] * 3, strict=True))]
    table = spark.createDataFrame(rows, "n int, text string, list array<string>, x double")
    write_exchange(table, f"{tmp_path}/rows")
    assert sorted(map(tuple, read_exchange(spark, f"{tmp_path}/rows", table.schema).collect())) == rows
    written = {int(line.value.split("\t")[0]): line.value.split("\t")[2] for line in spark.read.option("lineSep", "\n").text(f"{tmp_path}/rows").collect()}
    assert ast.literal_eval(written[4].replace("\\\\", "\\")) == lists[4]
    loaded = queries.exchange_catalogue(spark, small_root, f"{tmp_path}/catalogue")
    titles = build_titles(Sources(spark, small_root))
    assert loaded.dtypes == titles.dtypes
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, titles.collect()))
