"""Operators and column functions on small rows built here, including odd rows."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from cinelake.functions.bins import vote_bin
from cinelake.functions.text import decimal_text, missing, money_text, plain_int, split_list
from cinelake.operators.joins import hot_key_join
from cinelake.operators.ranking import global_rank, top_per_group, top_rows
from cinelake.operators.stats import box_stats, describe
from cinelake.operators.upsert import keyed_upsert


def test_plain_int_and_missing(spark):
    rows = [("12",), ("\\N",), (None,), ("Reality-TV",), ("-3",), (" 7",), ("1.0",), ("99999999999",), ("2019\n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(plain_int("s")).collect()]
    assert got == [12, None, None, None, -3, None, None, None, None]
    assert [r[0] for r in spark.createDataFrame(rows[:3], "s string").select(missing("s")).collect()] == \
        ["12", None, None]


def test_split_list_missing_gives_one_empty_genre(spark):
    rows = [("Drama,Comedy",), ("\\N",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "g string").select(split_list("g")).collect()]
    assert got == [["Drama", "Comedy"], [""], [""], [""]]


def test_vote_bin_edges(spark):
    votes = [100, 101, 1000, 1001, 25000, 25001, 99]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in votes], "v long").select(vote_bin("v")).collect()]
    assert got == [None, 1, 1, 2, 9, 10, None]


def test_display_formats(spark):
    rows = [(1234.5675,), (0.0005,), (1234567.0,), (-2500.4,)]
    df = spark.createDataFrame(rows, "x double")
    assert [r[0] for r in df.select(decimal_text("x", 3)).collect()] == ["1.234,568", "0,001", "1.234.567,000",
                                                                         "-2.500,400"]
    assert [r[0] for r in df.select(money_text("x")).collect()] == ["1.235 US$", "0 US$", "1.234.567 US$",
                                                                    "-2.500 US$"]


def _brute_box(values):
    xs = sorted(values)
    n = len(xs)

    def q(p):
        pos = (n - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)
    q1, med, q3 = q(0.25), q(0.5), q(0.75)
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [x for x in xs if lo_f <= x <= hi_f]
    return n, q1, med, q3, min(inside), max(inside), n - len(inside)


def test_box_stats_against_brute_force(spark):
    groups = {
        "a": [1.0, 2.0, 2.0, 3.0, 4.0, 100.0, -50.0],
        "b": [5.5],
        "c": [7.0, 7.0, 7.0, 7.1],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("a", None), ("d", None)]
    got = {r.g: r for r in box_stats(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    assert set(got) == {"a", "b", "c"}
    for g, vs in groups.items():
        r = got[g]
        want = _brute_box(vs)
        have = (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers)
        assert have[0] == want[0] and have[-1] == want[-1]
        for a, b in zip(have[1:-1], want[1:-1]):
            assert math.isclose(a, b, abs_tol=1e-12)


def test_describe_empty_and_single(spark):
    df = spark.createDataFrame([(1, 4.0), (2, 6.0), (3, None)], "k int, v double")
    rows = {r.subset: r for r in describe(df, "v", [("all", F.lit(True)), ("one", F.col("k") == 1),
                                                    ("none", F.col("k") > 9)]).collect()}
    assert rows["all"].n == 2 and rows["all"].mean == 5.0
    assert math.isclose(rows["all"].std, statistics.stdev([4.0, 6.0]))
    assert rows["one"].n == 1 and rows["one"].std is None and rows["one"].q50 == 4.0
    assert rows["none"].n == 0 and rows["none"].mean is None and rows["none"].q25 is None


def test_hot_key_join_equals_plain_join(spark):
    # made-up credits: one key holds 40 % of the rows, one key has no dimension row
    facts = [(i, "hot" if i % 5 < 2 else f"k{i % 37}") for i in range(2000)] + [(5000, "ghost")]
    dims = [("hot", "H")] + [(f"k{j}", f"name{j}") for j in range(37)]
    big = spark.createDataFrame(facts, "id int, key string")
    small = spark.createDataFrame(dims, "key string, name string")
    for how in ("inner", "left"):
        got = sorted(hot_key_join(big, small, "key", how=how).select("id", "key", "name").collect())
        want = sorted(big.join(small, "key", how).select("id", "key", "name").collect())
        assert got == want


def test_global_rank_matches_sorted_order(spark):
    rows = [(i % 13, f"p{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "score int, name string").repartition(7)
    order = [F.desc("score"), F.asc("name")]
    ranked = sorted(global_rank(df, order).collect(), key=lambda r: r["rank"])
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [r["rank"] for r in ranked] == list(range(1, 501))
    assert [(r.score, r.name) for r in ranked] == want
    top = top_rows(df, order, 10).collect()
    assert [(r.score, r.name) for r in sorted(top, key=lambda r: r["rank"])] == want[:10]


def test_top_per_group_with_ties(spark):
    rows = [("g", 1, "b"), ("g", 1, "a"), ("g", 0, "c"), ("h", 5, "x")]
    df = spark.createDataFrame(rows, "g string, v int, name string")
    got = sorted((r.g, r["rank"], r.name) for r in top_per_group(df, ["g"], [F.desc("v"), F.asc("name")], 2)
                 .collect())
    assert got == [("g", 1, "a"), ("g", 2, "b"), ("h", 1, "x")]


def test_keyed_upsert_replaces_with_nulls_and_is_idempotent(spark):
    cur = spark.createDataFrame([("t1", "en", 1), ("t2", "fr", 2)], "k string, lang string, n int")
    upd = spark.createDataFrame([("t2", None, None), ("t3", "de", 3)], "k string, lang string, n int")
    once = keyed_upsert(cur, upd, "k")
    twice = keyed_upsert(once, upd, "k")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [("t1", "en", 1), ("t2", None, None), ("t3", "de", 3)]


def _rows(df):
    from tests.oracle import _norm
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def test_parse_list_literal(spark):
    from cinelake.functions.text import parse_list_literal
    rows = [("['US', 'GB']",), ('["FR"]',), ("[]",), (None,), ("[not a list",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_list_literal("s")).collect()]
    assert got == [["US", "GB"], ["FR"], [], None, None]


def test_read_dump_tsv_keeps_leading_quotes(spark, tmp_path):
    from cinelake.sources.tables import read_dump_tsv
    # made-up dump rows: a title starting with a double quote must not swallow the next tab
    text = ("tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
            'tt1\tmovie\t"Quoted start\t"Quoted start\t0\t1999\t\\N\t90\tDrama,Comedy\n'
            "tt2\tshort\tPlain\tPlain\t0\t\\N\t\\N\t\\N\t\\N\n")
    path = tmp_path / "title_basics.tsv"
    path.write_text(text)
    rows = {r.tconst: r for r in read_dump_tsv(spark, str(path), "title_basics").collect()}
    assert rows["tt1"].primaryTitle == '"Quoted start' and rows["tt1"].startYear == "1999"
    assert rows["tt1"].genres == "Drama,Comedy" and rows["tt2"].runtimeMinutes == "\\N"


def test_missing_enrichment_reads_empty(spark, small_root, tmp_path):
    import shutil
    from cinelake.plans.titles import build_titles
    from cinelake.sources.tables import Sources
    for t in ("title_basics", "title_ratings", "name_basics", "title_principals"):
        shutil.copy(f"{small_root}/{t}.parquet", tmp_path / f"{t}.parquet")
    src = Sources(spark, str(tmp_path))
    assert src.enrichment.count() == 0
    titles = build_titles(src)
    assert titles.count() == build_titles(Sources(spark, small_root)).count()
    assert titles.filter("OriginalLanguage IS NOT NULL OR size(OriginCountry) > 0").count() == 0
    with pytest.raises(FileNotFoundError):
        src.countries.count()


def test_landed_json_round_trip(spark, small_root, tmp_path):
    from cinelake.sources.tables import LANDED_TIMESTAMP_FORMAT, Sources, read_landed_json
    src = Sources(spark, small_root).find_responses
    out = str(tmp_path / "landed")
    src.write.option("timestampNTZFormat", LANDED_TIMESTAMP_FORMAT).json(out)
    back = read_landed_json(spark, out, "find_responses")
    assert back.schema == src.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, src.collect()))


@pytest.mark.parametrize("partitions", [8, 200])
def test_global_rank_keeps_every_wide_row(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.range(400_000).select((F.col("id") * 7919 % 400_009).alias("v"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("wide"))
        got = global_rank(df, [F.desc("v")]).select("rank", "v", F.length("wide").alias("n")).toPandas().sort_values("rank")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got["rank"].tolist() == list(range(1, 400_001))
    assert got["v"].is_monotonic_decreasing and (got["n"] == 192).all()


def test_upsert_replaces_whole_rows_and_can_be_repeated(spark):
    current = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")], "k string, n int, s string")
    updates = spark.createDataFrame([("b", None, None), ("c", 4, "w")], "k string, n int, s string")
    once = keyed_upsert(current, updates, "k")
    expected = {("a", 1, "x"), ("b", None, None), (None, 3, "z"), ("c", 4, "w")}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in keyed_upsert(once, updates, "k").collect()} == expected


@pytest.mark.parametrize("counters", [2, 1000])
def test_narrowed_quantiles_equal_sorted_ones(spark, root, counters):
    from cinelake.operators.stats import narrowed_quantiles, value_histogram
    from cinelake.sources.tables import Sources
    src = Sources(spark, root)
    rows = [("votes", float(r.numVotes)) for r in src.title_ratings.collect()]
    rows += [("budget", float(r.Budget)) for r in src.enrichment.where("Budget > 0").collect()]
    rows += [("tiny", x) for x in (-1e200, -1e-200, 0.0, 0.1 + 0.2, 0.3, 1e-300, 5e17)] + [(None, 4.0), ("one", 7.0), ("none", None)]
    values: dict = {}
    for group, value in rows:
        if value is not None:
            values.setdefault(group, []).append(value)
    df = spark.createDataFrame(rows, "g string, v double")
    found = narrowed_quantiles(value_histogram(df, ["g"], "v"), ["g"], [0.0, 0.25, 0.5, 1.0], counters).collect()
    assert {r.g: r.n for r in found} == {g: len(v) for g, v in values.items()}
    for row in found:
        ordered = sorted(values[row.g])
        for p, q in zip([0.0, 0.25, 0.5, 1.0], row.q):
            place = (len(ordered) - 1) * p
            low, high = ordered[int(place)], ordered[min(int(place) + 1, len(ordered) - 1)]
            assert math.isclose(q, low + (high - low) * (place - int(place)), rel_tol=1e-12)
