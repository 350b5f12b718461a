"""Encoders that are saved and loaded give the features of those that were fitted."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from cinelake import queries
from cinelake.ml import features
from cinelake.ml.encoders import MovieEncoder, MovieEncoderModel
from cinelake.plans.titles import build_titles
from cinelake.session import stored
from cinelake.sources.tables import Sources


def rounded(rows) -> dict:
    return {(r.tconst, r.feature): round(r.value, 9) for r in rows.collect()}


@pytest.fixture(scope="module")
def titles(spark, root):
    return stored(build_titles(Sources(spark, root)))


def test_loaded_encoders_give_the_learning_features(spark, titles, tmp_path):
    known = features.excerpt(titles)
    fitted = Pipeline(stages=[MovieEncoder()]).fit(known)
    fitted.save(str(tmp_path / "encoders"))
    found = rounded(PipelineModel.load(str(tmp_path / "encoders")).transform(known))
    expected = rounded(features.ml_features(titles).where(f"feature NOT IN {tuple(features.TARGET_FEATURES)}"))
    assert found == expected


def test_new_movies_are_encoded_one_by_one(spark, titles, root, tmp_path):
    rows = queries.encode_new_movies(spark, root, str(tmp_path))
    found = rounded(rows)
    new = titles.filter("Type = 'Movies' AND IMDBVotes < 10000")
    assert {tconst for tconst, _ in found} == {r.tconst for r in new.select("tconst").collect()}
    model = MovieEncoderModel.load(str(next((tmp_path / "movie_encoders").iterdir())))
    few = [r.tconst for r in new.orderBy("tconst").limit(3).collect()]
    # another rating and fewer neighbours change nothing
    alone = new.filter(new.tconst.isin(few)).selectExpr(*[f"1.0D AS {c}" if c == "IMDBRating" else c for c in new.columns])
    assert rounded(model.transform(alone)) == {key: value for key, value in found.items() if key[0] in few}
