"""Documents keep columns whose names the operators could trip over."""

from cinelake.llm.mixing import mix_sources
from cinelake.llm.near_duplicates import keep_one_of_each

NAMES = ["a.b", "cell", "mix_order", "mix_source", "mix_k", "node", "fp", "c0"]


def test_columns_of_any_name_stay(spark):
    rows = [(i, "one two three four five " + "x" * (i // 2), "s", *range(i, i + len(NAMES))) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "mix_block", "mix_step", "mix_place"]
    assert sorted(tuple(row)[:-3] for row in mixed.collect()) == rows
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[::2]
    assert mix_sources(docs.limit(0)).count() == keep_one_of_each(docs.limit(0)).count() == 0
