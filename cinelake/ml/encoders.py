"""Feature encoders as Spark ML stages that can be saved, loaded in a later run and applied to other movies.

What an encoder has learned is a few tables. A saved model is a folder that holds them as Parquet beside Spark ML's own
metadata, so it loads like any other stage, alone or within a pipeline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.ml import features as fe
from cinelake.session import join_path, stored


class TableModel(Model, MLReadable, MLWritable):
    """A model whose fitted state is the DataFrames in ``tables``."""

    def __init__(self, tables: dict[str, DataFrame]):
        super().__init__()
        self.tables = tables

    def write(self) -> MLWriter:
        return TableModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return TableModelReader(cls)


class TableModelWriter(MLWriter):
    def __init__(self, model: TableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"tables": list(self.model.tables)})
        for name, table in self.model.tables.items():
            table.write.parquet(join_path(path, name))


class TableModelReader(MLReader):
    def __init__(self, kind: type[TableModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> TableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.kind({name: self.sparkSession.read.parquet(join_path(path, name)) for name in metadata["tables"]})
        model._resetUid(metadata["uid"])
        return model


class PeopleTargetEncoderModel(TableModel):
    """Adds one column per people feature (``<column>_<target>_<stat>``) to any rows, training or test."""

    def long_features(self, dataset: DataFrame) -> DataFrame:
        """(tconst, feature, value) rows: forty per input row."""
        return fe.people_features_from_stats(dataset, self.tables["stats"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = [f"{c}_{suffix}" for c in fe.PEOPLE_COLUMNS for _, suffix in fe._stat_columns()]
        wide = self.long_features(dataset).groupBy("tconst").pivot("feature", names).agg(F.first("value"))
        return dataset.join(wide, "tconst", "left")


class PeopleTargetEncoder(Estimator):
    """Learns people statistics from the rows it is fitted on (cleaned excerpt rows with targets)."""

    def _fit(self, dataset: DataFrame) -> PeopleTargetEncoderModel:
        return PeopleTargetEncoderModel({"stats": fe.people_stats_of(dataset)})


class MovieEncoderModel(TableModel):
    """Turns movies, as rows of ``titles``, into (tconst, feature, value) without zeros and nulls.

    A movie's features depend on its own row and on what was learned, never on the other movies or its own rating.
    Languages, genres and countries that were not learned give no row; unknown people count as the average one.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        learned = self.tables
        movies = stored(fe.filled_movies(dataset, learned["budget"]))
        parts = [
            fe.scaled_numeric(movies, learned["scaling"]),
            fe.onehot_language(movies, learned["languages"]),
            fe.multihot(movies, learned["vocabulary"]),
            fe.people_features_from_stats(movies, learned["people"]),
        ]
        return reduce(DataFrame.unionByName, parts).where("value IS NOT NULL AND value <> 0")


class MovieEncoder(Estimator):
    """Learns all that the learning features need from well-known movies: the budget median from all of them, the rest from
    training rows."""

    def _fit(self, dataset: DataFrame) -> MovieEncoderModel:
        budget = stored(fe.median_budget(dataset))
        train = stored(fe.filled_movies(dataset, budget).where(~fe.is_test(F.col("tconst"))))
        return MovieEncoderModel({
            "budget": budget, "scaling": fe.scaling_of(train), "languages": fe.known_languages(train),
            "vocabulary": fe.list_vocabulary(train), "people": fe.people_stats_of(train)})
