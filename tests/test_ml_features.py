"""Learning features against the check SQL at sf0.01."""

import pytest

from cinelake import queries
from cinelake.ml import features
from tests.oracle import Oracle, assert_same

CASES = [
    ("ml_clean", features.ML_CLEAN_SQL),
    ("ml_null_audit", features.ML_NULL_AUDIT_SQL),
    ("ml_list_cardinality", features.ML_LIST_CARDINALITY_SQL),
    ("ml_split", features.ML_SPLIT_SQL),
    ("ml_onehot_language", features.ML_ONEHOT_LANGUAGE_SQL),
    ("ml_multihot", features.ML_MULTIHOT_SQL),
    ("ml_scaled_numeric", features.ML_SCALED_NUMERIC_SQL),
    ("ml_people_stats", features.ML_PEOPLE_STATS_SQL),
    ("ml_people_features", features.ML_PEOPLE_FEATURES_SQL),
    ("ml_features", features.ML_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, root, oracle, name, sql):
    assert_same(getattr(queries, name)(spark, root), oracle, sql)


def test_mended_features_against_sql(spark, small_root):
    assert_same(queries.ml_mended_features(spark, small_root), Oracle(small_root), features.ML_MENDED_FEATURES_SQL)


def test_split_is_about_a_fifth_and_layout_free(spark, root):
    a = queries.ml_split(spark, root)
    b = a.repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter("is_test").count() / a.count()
    assert 0.1 < share < 0.3


def test_split_exact_arithmetic(spark):
    # big title numbers: the product exceeds 64 bits, the flag must still be exact
    rows = [("tt99999999999",), ("tt0000005",), ("tt18446744073709551617",)]
    got = [r.t for r in spark.createDataFrame(rows, "tconst string")
           .select(features.is_test(features.F.col("tconst")).alias("t")).collect()]
    want = [((int(t[2:]) * 2654435761 + 42) % 4294967296) % 5 == 0 for (t,) in rows]
    assert got == want


def test_encoder_stage_matches_feature_rows(spark, root):
    from cinelake.ml.encoders import PeopleTargetEncoder
    from cinelake.plans.titles import build_titles
    from cinelake.sources.tables import Sources
    prep = features.prepared(build_titles(Sources(spark, root)))
    model = PeopleTargetEncoder().fit(prep.filter("NOT is_test"))
    wide = model.transform(prep)
    assert wide.count() == prep.count()
    long = {(r.tconst, r.feature): r.value for r in features.ml_people_features(prep).collect()}
    row = wide.orderBy("tconst").first()
    for c in features.PEOPLE_COLUMNS:
        for stat in ("IMDBRating_mean", "IMDBVotes_max"):
            name = f"{c}_{stat}"
            assert abs(row[name] - long[(row.tconst, name)]) < 1e-9
