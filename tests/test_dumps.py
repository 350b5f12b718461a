"""Catalogue tables written as published dumps and loaded again."""

import gzip

from cinelake import queries
from cinelake.schemas import SOURCE_SCHEMAS
from cinelake.sources.dumps import read_dump, write_dump
from cinelake.sources.tables import Sources


def test_awkward_values_survive(spark, tmp_path):
    # made-up rows with everything that tab-separated text may trip over
    rows = [
        ("tt1", "movie", '"quoted', "", "0", None, "\\N", " 90 ", "a,b"),
        ("tt2", "#comment", "back\\slash", "\\\\N", None, "", None, "é ß", "'"),
        ("tt3", "tab\there", "line\nend", "return\r", "\\", '"', '""', ",", " "),
    ]
    table = spark.createDataFrame(rows, SOURCE_SCHEMAS["title_basics"]).repartition(2)
    path = tmp_path / "dump"
    write_dump(table, str(path))
    clean = {tuple(None if v in (None, "\\N") else v.translate({9: " ", 10: " ", 13: " "}) for v in row) for row in rows}
    assert {tuple(row) for row in read_dump(spark, str(path), "title_basics").collect()} == clean
    for file in path.glob("*.gz"):
        lines = gzip.open(file, "rt", encoding="utf-8", newline="\n").read().split("\n")
        assert lines[0].split("\t") == SOURCE_SCHEMAS["title_basics"].fieldNames()
        assert all(len(line.split("\t")) == 9 for line in lines[:-1]) and lines[-1] == ""


def test_all_tables_come_back(spark, small_root, tmp_path):
    loaded = queries.load_dumps(spark, small_root, str(tmp_path))
    for name in ("title_basics", "title_ratings", "name_basics", "title_principals"):
        table = Sources(spark, small_root).table(name)
        rows = {tuple(None if v == "\\N" else v.translate({9: " ", 10: " ", 13: " "}) if isinstance(v, str) else v for v in row) for row in table.collect()}
        found = loaded.where(loaded.dump == name).select(table.columns).collect()
        assert len(found) == len(rows) and set(map(tuple, found)) == rows
