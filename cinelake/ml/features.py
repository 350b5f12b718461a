"""Features for predicting a movie's rating and (log) vote count from the excerpt of well-known movies.

All steps are DataFrame operations, fitted on training rows only:
cleaning and imputation, a layout-independent train/test split, one-hot and
multi-hot encodings with vocabularies learned from training rows,
standardisation, and target encoding of the people lists (per-person
statistics over training titles, averaged per movie with a per-column
fallback for unseen people). The long (tconst, feature, value) table is the
exchange format between the steps and the models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import hot_key_join
from cinelake.operators.ranking import top_per_group
from cinelake.plans.titles import movie_excerpt
from cinelake.session import stored

PEOPLE_COLUMNS = ["Directors", "Actors", "Actresses", "Writers", "Composers"]
MULTIHOT_COLUMNS = ["Genres", "OriginCountry"]
LIST_COLUMNS = ["Genres", "OriginCountry", "Directors", "Writers", "Actors", "Actresses", "Cinematographers",
                "Composers"]
PREDICTORS = ["OriginalLanguage", "OriginCountry", "StartYear", "Genres", "Runtime", "Budget", "Adult", "Directors",
              "Writers", "Actors", "Actresses", "Cinematographers", "Composers"]
NUMERIC_PREDICTORS = ["StartYear", "Runtime", "Budget", "Adult"]
SCALED_FEATURES = ["StartYear", "Runtime", "Budget", "Adult", "HasBudget", "Budget_log", "HasDirectors", "HasActors",
                   "HasActresses", "HasWriters", "HasComposers"]
TARGETS = [("IMDBRating", "IMDBRating"), ("log_votes", "IMDBVotes")]
STATS = ["mean", "count", "min", "max"]
TARGET_FEATURES = ["target_rating", "target_log_votes", "is_test"]

# Train/test split: multiplicative hash of the title number, one fifth for test.
SPLIT_MULTIPLIER = 2654435761
SPLIT_SEED = 42
SPLIT_MODULUS = 4294967296
SPLIT_BUCKETS = 5


def excerpt(titles: DataFrame, min_votes: int = 10000) -> DataFrame:
    return movie_excerpt(titles, min_votes)


def is_test(tconst: Column) -> Column:
    """Test-row flag from the title number alone, in exact integer arithmetic.

    The title number is reduced modulo 2^32 first, so the product stays
    within a 22-digit decimal whatever the number of digits.
    """
    digits = F.regexp_replace(tconst, "[^0-9]", "").cast("decimal(38,0)")
    m = F.lit(SPLIT_MODULUS).cast("decimal(38,0)")
    reduced = F.pmod(digits, m).cast("decimal(10,0)")
    mixed = reduced * F.lit(SPLIT_MULTIPLIER).cast("decimal(10,0)") + F.lit(SPLIT_SEED).cast("decimal(10,0)")
    return F.pmod(F.pmod(mixed, m.cast("decimal(11,0)")), F.lit(SPLIT_BUCKETS)) == F.lit(0)


def ml_split(titles: DataFrame) -> DataFrame:
    return excerpt(titles).select("tconst", is_test(F.col("tconst")).alias("is_test"))


def _unknown_if_empty(c: str) -> Column:
    return F.when(F.size(F.col(c)) == 0, F.array(F.lit(f"{c}_Unknown"))).otherwise(F.col(c))


def ml_clean(titles: DataFrame) -> DataFrame:
    """Cleaned excerpt: language filled, zero budgets imputed with the median, flags, marked empty lists."""
    return clean_movies(excerpt(titles), excerpt(titles))


def clean_movies(movies: DataFrame, known: DataFrame) -> DataFrame:
    """``movies`` cleaned for learning; budgets that are missing or zero take the median over ``known``."""
    return filled_movies(movies, median_budget(known))


def median_budget(known: DataFrame) -> DataFrame:
    """One row with the median ``Budget``, counting missing ones as zero."""
    return known.select(F.coalesce(F.col("Budget"), F.lit(0.0)).alias("b")).agg(F.median("b").alias("Budget"))


def filled_movies(movies: DataFrame, median: DataFrame) -> DataFrame:
    """``movies`` cleaned for learning, with the one value of ``median`` for budgets that are missing or zero."""
    budget0 = F.coalesce(F.col("Budget"), F.lit(0.0))
    median = median.scalar()
    budget = F.when(budget0 == 0, median).otherwise(budget0)
    return movies.select(
        "tconst",
        F.coalesce(F.col("OriginalLanguage"), F.lit("Unknown")).alias("OriginalLanguage"),
        "StartYear", "Runtime", "Adult",
        budget.cast("double").alias("Budget"),
        (budget0 != 0).cast("int").alias("HasBudget"),
        F.when(budget > 0, F.ln(budget)).alias("Budget_log"),
        *[(F.size(F.col(c)) > 0).cast("int").alias(f"Has{c}") for c in PEOPLE_COLUMNS],
        *[_unknown_if_empty(c).alias(c) for c in MULTIHOT_COLUMNS + PEOPLE_COLUMNS],
        "IMDBRating",
        F.ln(F.col("IMDBVotes")).alias("log_votes"),
    )


def prepared(titles: DataFrame) -> DataFrame:
    """Cleaned excerpt with its test flag."""
    return ml_clean(titles).withColumn("is_test", is_test(F.col("tconst")))


def ml_null_audit(titles: DataFrame) -> DataFrame:
    """Missing, zero and empty counts per predictor column of the raw excerpt, in one scan."""
    ex = excerpt(titles)
    aggs = []
    for c in PREDICTORS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
        if c in NUMERIC_PREDICTORS:
            aggs.append(F.count_if(F.col(c) == 0).alias(f"zero_{c}"))
        if c in LIST_COLUMNS:
            aggs.append(F.count_if(F.size(F.col(c)) == 0).alias(f"empty_{c}"))
    wide = ex.agg(*aggs)
    none = F.lit(None).cast("bigint")
    rows = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("n_null"),
        (F.col(f"zero_{c}") if c in NUMERIC_PREDICTORS else none).alias("n_zero"),
        (F.col(f"empty_{c}") if c in LIST_COLUMNS else none).alias("n_empty"),
    ) for c in PREDICTORS]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _stack_lists(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """(keep..., column_name, element): one row per list element of each column, repeats kept."""
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("items")) for c in columns])
    return df.select(*keep, F.explode(stacked).alias("_s")).select(
        *keep, "_s.column_name", F.explode("_s.items").alias("element"))


def ml_list_cardinality(titles: DataFrame) -> DataFrame:
    """Distinct elements (plus one when some list is empty) and empty lists per list column."""
    ex = excerpt(titles)
    empties = ex.agg(*[F.count_if(F.size(F.col(c)) == 0).alias(c) for c in LIST_COLUMNS])
    empties = empties.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_empty")) for c in LIST_COLUMNS])).alias("r")) \
        .select("r.*")
    distinct = _stack_lists(ex, LIST_COLUMNS, []).filter(F.col("element").isNotNull()) \
        .groupBy("column_name").agg(F.count_distinct("element").alias("_d"))
    return empties.join(distinct, "column_name", "left").select(
        "column_name",
        (F.coalesce(F.col("_d"), F.lit(0)) + F.when(F.col("n_empty") > 0, 1).otherwise(0)).cast("bigint")
        .alias("n_distinct"),
        "n_empty")


def ml_onehot_language(prep: DataFrame) -> DataFrame:
    """One-hot language rows; categories from training rows, unseen languages give no row."""
    return onehot_language(prep, known_languages(prep.filter(~F.col("is_test"))))


def known_languages(train: DataFrame) -> DataFrame:
    return train.select("OriginalLanguage").distinct()


def onehot_language(rows: DataFrame, languages: DataFrame) -> DataFrame:
    return rows.join(languages, "OriginalLanguage", "left_semi").select(
        "tconst", F.concat(F.lit("OriginalLanguage_"), F.col("OriginalLanguage")).alias("feature"),
        F.lit(1.0).alias("value"))


def ml_multihot(prep: DataFrame) -> DataFrame:
    """Multi-hot genre and country rows; vocabularies from training rows, unseen elements ignored."""
    return multihot(prep, list_vocabulary(prep.filter(~F.col("is_test"))))


def list_vocabulary(train: DataFrame) -> DataFrame:
    """(column_name, element) of all genres and countries."""
    return _stack_lists(train, MULTIHOT_COLUMNS, []).filter(F.col("element").isNotNull()).distinct()


def multihot(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return _stack_lists(rows, MULTIHOT_COLUMNS, ["tconst"]).join(vocabulary, ["column_name", "element"], "left_semi").select(
        "tconst", F.concat(F.col("column_name"), F.lit("__"), F.col("element")).alias("feature"),
        F.lit(1.0).alias("value")).distinct()


def ml_scaled_numeric(prep: DataFrame) -> DataFrame:
    """Standardised numeric features; mean and population deviation from training rows."""
    return scaled_numeric(prep, scaling_of(prep.filter(~F.col("is_test"))))


def _numbers(rows: DataFrame) -> DataFrame:
    stacked = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                        for c in SCALED_FEATURES])
    return rows.select("tconst", F.inline(stacked))


def scaling_of(train: DataFrame) -> DataFrame:
    """(feature, _mean, _std) of the numeric features."""
    return _numbers(train).groupBy("feature").agg(F.avg("x").alias("_mean"), F.stddev_pop("x").alias("_std"))


def scaled_numeric(rows: DataFrame, stats: DataFrame) -> DataFrame:
    v = F.when(F.col("x").isNull(), F.lit(None).cast("double")) \
        .when(F.coalesce(F.col("_std"), F.lit(0.0)) == 0, F.lit(0.0)) \
        .otherwise((F.col("x") - F.col("_mean")) / F.col("_std"))
    return _numbers(rows).join(F.broadcast(stats), "feature", "left").select("tconst", "feature", v.alias("value"))


def people_stats_of(rows: DataFrame) -> DataFrame:
    """Per (people column, person): mean, count, min, max of rating and log votes over ``rows``."""
    entries = _stack_lists(rows, PEOPLE_COLUMNS, ["IMDBRating", "log_votes"])
    aggs = []
    for t, _ in TARGETS:
        aggs += [F.avg(t).alias(f"{t}_mean"), F.count(t).alias(f"{t}_count"),
                 F.min(t).alias(f"{t}_min"), F.max(t).alias(f"{t}_max")]
    return entries.withColumnRenamed("element", "person").groupBy("column_name", "person").agg(*aggs)


def ml_people_stats(prep: DataFrame) -> DataFrame:
    """Per (people column, person): rating and log-vote statistics over the training titles."""
    return people_stats_of(prep.filter(~F.col("is_test")))


def _stat_columns() -> list[tuple[str, str]]:
    """(stats column, feature suffix) pairs: log votes are named after the vote count they encode."""
    return [(f"{t}_{s}", f"{name}_{s}") for t, name in TARGETS for s in STATS]


def ml_people_features(prep: DataFrame) -> DataFrame:
    """Forty target-encoded features per movie: mean over its people of their training statistics."""
    return people_features_from_stats(prep, ml_people_stats(prep))


def people_features_from_stats(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """(tconst, feature, value): per row and people column, the mean of its people's statistics.

    People without statistics take the column's fallback: the unweighted
    mean of each statistic over that column's persons. The person lookup is
    a hot-key join: placeholder persons such as 'Actors_Unknown' and very
    prolific people hold a large share of the list entries.
    """
    cols = _stat_columns()
    fallback = stats.groupBy("column_name").agg(*[F.avg(c).alias(f"_fb_{c}") for c, _ in cols])
    entries = _stack_lists(rows, PEOPLE_COLUMNS, ["tconst"]).withColumnRenamed("element", "person")
    looked_up = hot_key_join(entries, stats, ["column_name", "person"], how="left") \
        .join(F.broadcast(fallback), "column_name", "left")
    per_movie = looked_up.groupBy("tconst", "column_name").agg(
        *[F.avg(F.coalesce(F.col(c), F.col(f"_fb_{c}"))).alias(c) for c, _ in cols])
    stacked = F.array(*[F.struct(F.lit(suffix).alias("suffix"), F.col(c).cast("double").alias("value"))
                        for c, suffix in cols])
    return per_movie.select("tconst", "column_name", F.explode(stacked).alias("_f")).select(
        "tconst", F.concat(F.col("column_name"), F.lit("_"), F.col("_f.suffix")).alias("feature"), "_f.value")


def ml_mended_features(titles: DataFrame) -> DataFrame:
    """People features free of the movie's own targets, and budgets filled with the median of those above zero."""
    ex = stored(excerpt(titles))
    median = ex.filter("Budget <> 0").agg(F.median("Budget")).scalar()
    budget = F.when(F.coalesce(F.col("Budget"), F.lit(0.0)) == 0, median).otherwise(F.col("Budget")).cast("double")
    budgets = ex.select("tconst", budget.alias("Budget")).select("tconst", F.inline(F.array(
        F.struct(F.lit("Budget").alias("feature"), F.col("Budget").alias("value")),
        F.struct(F.lit("Budget_log").alias("feature"), F.when(F.col("Budget") > 0, F.ln("Budget")).alias("value")))))
    return leave_one_out_people_features(stored(prepared(ex))).unionByName(budgets)


def leave_one_out_people_features(prep: DataFrame) -> DataFrame:
    """The people features of each movie, from the statistics of all training rows except the movie itself.

    A person's statistics without one movie follow from the totals: counts and sums are reduced by the movie's share,
    and a minimum or maximum that the movie holds gives way to the next best of another movie. The fallback for people
    without statistics, an average over all persons of the column, is corrected likewise for the movie's own people.
    """
    person = ["column_name", "person"]
    targets = [t for t, _ in TARGETS]
    entries = _stack_lists(prep, PEOPLE_COLUMNS, ["tconst", "is_test", *targets]).withColumnRenamed("element", "person")
    listed = entries.groupBy("tconst", *person).agg(
        F.count(F.lit(1)).alias("times"), F.any_value("is_test").alias("is_test"),
        *[F.any_value(t).alias(t) for t in targets])
    train = listed.filter(~F.col("is_test"))
    totals = train.groupBy(*person).agg(
        F.sum("times").alias("n"), *[F.sum(F.col(t) * F.col("times")).alias(f"{t}_sum") for t in targets])
    # The two best movies of each person at either end of each target; the limit per group applies before the shuffle.
    ends = [(f"{t}_{end}", sign * F.col(t)) for t in targets for end, sign in (("min", 1), ("max", -1))]
    keyed = train.select(*person, "tconst", F.inline(F.array(*[
        F.struct(F.lit(name).alias("end"), key.cast("double").alias("key")) for name, key in ends])))
    best = top_per_group(keyed, [*person, "end"], [F.asc("key"), F.asc("tconst")], 2).groupBy(*person).agg(*[
        F.max(F.when((F.col("end") == name) & (F.col("rank") == place), F.struct("key", "tconst"))).alias(f"{name}_{place}")
        for name, _ in ends for place in (1, 2)])
    known = totals.join(best, person)

    columns = [c for c, _ in _stat_columns()]
    whole, others = {}, {}
    own = F.when(F.col("is_test"), F.lit(0)).otherwise(F.col("times"))
    left = F.col("n") - own
    for t in targets:
        whole[f"{t}_mean"] = F.col(f"{t}_sum") / F.col("n")
        others[f"{t}_mean"] = (F.col(f"{t}_sum") - own * F.col(t)) / left
        whole[f"{t}_count"], others[f"{t}_count"] = F.col("n"), left
        for end, sign in (("min", 1), ("max", -1)):
            first, second = F.col(f"{t}_{end}_1"), F.col(f"{t}_{end}_2")
            whole[f"{t}_{end}"] = sign * first["key"]
            others[f"{t}_{end}"] = sign * F.when(first["tconst"] == F.col("tconst"), second["key"]).otherwise(first["key"])

    column_totals = known.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("persons"), *[F.sum(whole[c]).alias(f"all_{c}") for c in columns])
    looked_up = hot_key_join(listed, known, person, how="left")
    has_stats = F.coalesce(left > 0, F.lit(False))
    per_movie = looked_up.groupBy("tconst", "column_name").agg(
        F.sum("times").alias("entries"),
        F.sum(F.when(has_stats, F.col("times")).otherwise(0)).alias("seen"),
        F.count_if(F.col("n").isNotNull() & ~has_stats).alias("gone"),
        *[F.coalesce(F.sum(F.when(has_stats, F.col("times") * others[c])), F.lit(0.0)).alias(f"sum_{c}") for c in columns],
        *[F.coalesce(F.sum(F.coalesce(F.when(has_stats, others[c]), F.lit(0.0)) - whole[c]), F.lit(0.0)).alias(f"change_{c}")
          for c in columns])
    remaining = F.col("persons") - F.col("gone")

    def value(c: str) -> Column:
        fallback = F.when(remaining > 0, (F.col(f"all_{c}") + F.col(f"change_{c}")) / remaining)
        unseen = F.col("entries") - F.col("seen")
        return (F.col(f"sum_{c}") + F.when(unseen > 0, unseen * fallback).otherwise(0.0)) / F.col("entries")

    features = F.array(*[F.struct(F.concat("column_name", F.lit(f"_{suffix}")).alias("feature"), value(c).alias("value"))
                         for c, suffix in _stat_columns()])
    return per_movie.join(F.broadcast(column_totals), "column_name", "left").select("tconst", F.inline(features))


def ml_features(titles: DataFrame) -> DataFrame:
    """The full long feature table with targets and split; zero and null values left out.

    The prepared excerpt feeds four encoders; it is stored
    so that the source joins behind it run once instead of once per encoder.
    """
    prep = stored(prepared(titles))
    return feature_table(prep, ml_people_features(prep))


def feature_table(prep: DataFrame, people_features: DataFrame) -> DataFrame:
    """All features of the prepared movies with their targets and split, as (tconst, feature, value)."""
    parts = [ml_scaled_numeric(prep), ml_onehot_language(prep), ml_multihot(prep), people_features]
    feats = parts[0]
    for p in parts[1:]:
        feats = feats.unionByName(p)
    feats = feats.filter(F.col("value").isNotNull() & (F.col("value") != 0))
    targets = prep.select("tconst", F.explode(F.array(
        F.struct(F.lit("target_rating").alias("feature"), F.col("IMDBRating").cast("double").alias("value")),
        F.struct(F.lit("target_log_votes").alias("feature"), F.col("log_votes").alias("value")),
        F.struct(F.lit("is_test").alias("feature"), F.col("is_test").cast("double").alias("value")),
    )).alias("_t")).select("tconst", "_t.feature", "_t.value")
    return feats.unionByName(targets)


# -- check SQL (DuckDB) over ``titles`` ----------------------------------------------------------------------

_EXCERPT_SQL = "SELECT * FROM titles WHERE Type = 'Movies' AND IMDBVotes >= 10000"
_BUDGET_SQL = "(CASE WHEN b0 = 0 THEN m.med ELSE b0 END)"

ML_CLEAN_SQL = f"""
WITH ex AS ({_EXCERPT_SQL}),
m AS (SELECT quantile_cont(coalesce(Budget, 0.0), 0.5) AS med FROM ex),
b AS (SELECT ex.*, coalesce(Budget, 0.0) AS b0 FROM ex)
SELECT tconst, coalesce(OriginalLanguage, 'Unknown') AS OriginalLanguage, StartYear, Runtime, Adult,
  CAST({_BUDGET_SQL} AS DOUBLE) AS Budget, CAST(b0 <> 0 AS INTEGER) AS HasBudget,
  CASE WHEN {_BUDGET_SQL} > 0 THEN ln({_BUDGET_SQL}) END AS Budget_log,
  {", ".join(f"CAST(len({c}) > 0 AS INTEGER) AS Has{c}" for c in PEOPLE_COLUMNS)},
  {", ".join(f"CASE WHEN len({c}) = 0 THEN ['{c}_Unknown'] ELSE {c} END AS {c}"
             for c in MULTIHOT_COLUMNS + PEOPLE_COLUMNS)},
  IMDBRating, ln(IMDBVotes) AS log_votes
FROM b, m
"""

_IS_TEST_SQL = ("((CAST(regexp_replace(tconst, '[^0-9]', '', 'g') AS HUGEINT) * 2654435761 + 42) "
                "% 4294967296) % 5 = 0")

ML_SPLIT_SQL = f"SELECT tconst, {_IS_TEST_SQL} AS is_test FROM ({_EXCERPT_SQL})"

_PREP_SQL = f"SELECT c.*, {_IS_TEST_SQL} AS is_test FROM ({ML_CLEAN_SQL}) c"

ML_NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS n_null, "
    + (f"count_if({c} = 0)" if c in NUMERIC_PREDICTORS else "CAST(NULL AS BIGINT)") + " AS n_zero, "
    + (f"count_if(len({c}) = 0)" if c in LIST_COLUMNS else "CAST(NULL AS BIGINT)") + " AS n_empty "
    + f"FROM ({_EXCERPT_SQL})"
    for c in PREDICTORS
)

ML_LIST_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST((SELECT count(DISTINCT e) FROM (SELECT unnest({c}) AS e FROM ({_EXCERPT_SQL})) "
    f"WHERE e IS NOT NULL) + CAST(count_if(len({c}) = 0) > 0 AS INTEGER) AS BIGINT) AS n_distinct, "
    f"count_if(len({c}) = 0) AS n_empty FROM ({_EXCERPT_SQL})"
    for c in LIST_COLUMNS
)

ML_ONEHOT_LANGUAGE_SQL = f"""
WITH p AS ({_PREP_SQL})
SELECT tconst, 'OriginalLanguage_' || OriginalLanguage AS feature, 1.0::DOUBLE AS value FROM p
WHERE OriginalLanguage IN (SELECT OriginalLanguage FROM p WHERE NOT is_test)
"""

_MULTIHOT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT tconst, is_test, '{c}' AS column_name, unnest({c}) AS element FROM p" for c in MULTIHOT_COLUMNS)

ML_MULTIHOT_SQL = f"""
WITH p AS ({_PREP_SQL}), r AS ({_MULTIHOT_ROWS_SQL}),
v AS (SELECT DISTINCT column_name, element FROM r WHERE NOT is_test AND element IS NOT NULL)
SELECT DISTINCT tconst, column_name || '__' || element AS feature, 1.0::DOUBLE AS value
FROM r JOIN v USING (column_name, element)
"""

_SCALED_LONG_SQL = " UNION ALL ".join(
    f"SELECT tconst, is_test, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM p" for c in SCALED_FEATURES)

ML_SCALED_NUMERIC_SQL = f"""
WITH p AS ({_PREP_SQL}), l AS ({_SCALED_LONG_SQL}),
s AS (SELECT feature, avg(x) AS mu, stddev_pop(x) AS sd FROM l WHERE NOT is_test GROUP BY feature)
SELECT tconst, feature,
  CASE WHEN x IS NULL THEN NULL WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (x - mu) / sd END AS value
FROM l LEFT JOIN s USING (feature)
"""

_PEOPLE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT tconst, is_test, IMDBRating, log_votes, '{c}' AS column_name, unnest({c}) AS person FROM p"
    for c in PEOPLE_COLUMNS)

_STATS_AGG_SQL = ", ".join(
    f"avg({t}) AS {t}_mean, count({t}) AS {t}_count, min({t}) AS {t}_min, max({t}) AS {t}_max" for t, _ in TARGETS)

ML_PEOPLE_STATS_SQL = f"""
WITH p AS ({_PREP_SQL}), r AS ({_PEOPLE_ROWS_SQL})
SELECT column_name, person, {_STATS_AGG_SQL} FROM r WHERE NOT is_test GROUP BY column_name, person
"""

_STAT_COLS = [f"{t}_{s}" for t, _ in TARGETS for s in STATS]

ML_PEOPLE_FEATURES_SQL = f"""
WITH p AS ({_PREP_SQL}), r AS ({_PEOPLE_ROWS_SQL}),
s AS (SELECT column_name, person, {_STATS_AGG_SQL} FROM r WHERE NOT is_test GROUP BY column_name, person),
fb AS (SELECT column_name, {", ".join(f"avg({c}) AS {c}" for c in _STAT_COLS)} FROM s GROUP BY column_name),
j AS (SELECT r.tconst, r.column_name,
        {", ".join(f"CAST(coalesce(s.{c}, fb.{c}) AS DOUBLE) AS {c}" for c in _STAT_COLS)}
      FROM r LEFT JOIN s ON s.column_name = r.column_name AND s.person = r.person
      LEFT JOIN fb ON fb.column_name = r.column_name),
a AS (SELECT tconst, column_name, {", ".join(f"avg({c}) AS {c}" for c in _STAT_COLS)} FROM j GROUP BY ALL),
u AS (UNPIVOT a ON {", ".join(_STAT_COLS)} INTO NAME stat VALUE value)
SELECT tconst, column_name || '_' || replace(stat, 'log_votes', 'IMDBVotes') AS feature, value FROM u
"""

ML_FEATURES_SQL = f"""
WITH p AS ({_PREP_SQL}),
f AS (SELECT * FROM ({ML_SCALED_NUMERIC_SQL}) UNION ALL SELECT * FROM ({ML_ONEHOT_LANGUAGE_SQL})
      UNION ALL SELECT * FROM ({ML_MULTIHOT_SQL}) UNION ALL SELECT * FROM ({ML_PEOPLE_FEATURES_SQL}))
SELECT * FROM f WHERE value IS NOT NULL AND value <> 0
UNION ALL SELECT tconst, 'target_rating', IMDBRating FROM p
UNION ALL SELECT tconst, 'target_log_votes', log_votes FROM p
UNION ALL SELECT tconst, 'is_test', CASE WHEN is_test THEN 1.0 ELSE 0.0 END FROM p
"""

_MENDED_BUDGET_SQL = "CASE WHEN coalesce(Budget, 0) = 0 THEN m.med ELSE Budget END"

# Builds every movie's statistics from the other training rows, so it is for small tables only.
ML_MENDED_FEATURES_SQL = f"""
WITH p AS MATERIALIZED ({_PREP_SQL}), r AS MATERIALIZED ({_PEOPLE_ROWS_SQL}),
s AS MATERIALIZED (SELECT p.tconst AS movie, r.column_name, r.person, {_STATS_AGG_SQL.replace("(", "(r.")}
      FROM p JOIN r ON NOT r.is_test AND r.tconst <> p.tconst GROUP BY ALL),
fb AS (SELECT movie, column_name, {", ".join(f"avg({c}) AS {c}" for c in _STAT_COLS)} FROM s GROUP BY ALL),
j AS (SELECT r.tconst, r.column_name, {", ".join(f"CAST(coalesce(s.{c}, fb.{c}) AS DOUBLE) AS {c}" for c in _STAT_COLS)}
      FROM r LEFT JOIN s ON s.movie = r.tconst AND s.column_name = r.column_name AND s.person = r.person
      LEFT JOIN fb ON fb.movie = r.tconst AND fb.column_name = r.column_name),
a AS (SELECT tconst, column_name, {", ".join(f"avg({c}) AS {c}" for c in _STAT_COLS)} FROM j GROUP BY ALL),
u AS (SELECT * FROM a UNPIVOT INCLUDE NULLS (value FOR stat IN ({", ".join(_STAT_COLS)}))),
ex AS ({_EXCERPT_SQL}), m AS (SELECT quantile_cont(Budget, 0.5) AS med FROM ex WHERE Budget <> 0),
b AS (SELECT tconst, CAST({_MENDED_BUDGET_SQL} AS DOUBLE) AS Budget FROM ex, m)
SELECT tconst, column_name || '_' || replace(stat, 'log_votes', 'IMDBVotes') AS feature, value FROM u
UNION ALL SELECT tconst, 'Budget', Budget FROM b
UNION ALL SELECT tconst, 'Budget_log', CASE WHEN Budget > 0 THEN ln(Budget) END FROM b
"""
