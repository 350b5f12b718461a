"""Tables that are changed a little at a time."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.streaming.change_table import ChangeTable

SCHEMA = StructType().add("k", "string").add("n", "integer")


def test_newest_rows_win_whenever_all_are_written_anew(spark, tmp_path):
    for full_after in (2, 100):
        root = str(tmp_path / f"table-{full_after}")
        table = ChangeTable(spark, root, SCHEMA, ["k"], buckets=4, full_after=full_after)
        assert table.read(9).count() == 0
        state, states = {}, []
        for batch in range(5):
            changes = {f"k{i}": batch for i in range(batch, 12, batch + 1)} if batch != 3 else {}
            state |= changes
            states.append(dict(state))
            rows = spark.createDataFrame(list(changes.items()), SCHEMA)
            table.write(rows, batch)
            if batch == 2:
                table.write(rows, batch)  # a batch that runs again after a crash
        for batch, expected in enumerate(states):
            assert dict(map(tuple, table.read(batch + 1).collect())) == expected
        some = spark.createDataFrame([("k3", 0), ("k5", 0)], SCHEMA)
        near = dict(map(tuple, table.read(9, table.buckets_of(some)).collect()))
        assert near.items() <= state.items() and {"k3", "k5"} <= near.keys() and len(near) < len(state)


def test_a_batch_writes_what_it_changes_only(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "t"), SCHEMA, ["k"])
    table.write(spark.range(1000).selectExpr("CAST(id AS string) AS k", "1 AS n"), 0)
    table.write(spark.createDataFrame([("7", 2)], SCHEMA), 1)
    last = max(os.listdir(tmp_path / "t"))
    assert spark.read.parquet(str(tmp_path / "t" / last)).count() == 1
    assert table.read(2).where("n = 2").count() == 1 and table.read(2).count() == 1000


def test_a_version_holds_each_key_once(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], [F.desc("n")])
    table.write(spark.createDataFrame([("a", 1), ("a", 3), ("a", 2), (None, 4), (None, 5)], SCHEMA), 0)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2
    assert {tuple(row) for row in table.read(1).collect()} == {("a", 3), (None, 5)}
