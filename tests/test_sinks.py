import os

import pytest

from patchledger.sources.sinks import read_csv_table, write_csv_table

# Made-up notes with the characters a CSV export must survive.
ROWS = [("a", 1, 'said "hi", left'), ("b", 2, "line one\nline two"), ("c", None, ""), ("d", 4, None),
        ("e", 5, " SUCCESS "), ("f", 6, "NA")]


@pytest.mark.parametrize("one_file", [True, False])
def test_csv_round_trip_keeps_quotes_breaks_and_nulls(spark, tmp_path, one_file):
    df = spark.createDataFrame(ROWS, "k string, n int, note string").repartition(3)
    path = str(tmp_path / "export")
    write_csv_table(df.union(df), path, ["k"], one_file)
    write_csv_table(df, path, ["k"], one_file)
    assert [tuple(r) for r in read_csv_table(spark, path, df.schema).orderBy("k").collect()] == ROWS
    assert (len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1) or not one_file


def test_part_files_follow_the_order(spark, tmp_path):
    path, merging = str(tmp_path / "export"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, False)
    write_csv_table(spark.range(0, 5000, 1, 8).selectExpr("5000 - id as n"), path, ["n"])
    spark.conf.unset(merging)
    parts = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    texts = [(tmp_path / "export" / f).read_text().split() for f in parts]
    assert len(parts) > 1 and all(t[0] == "n" for t in texts)
    assert [int(n) for t in texts for n in t[1:]] == list(range(1, 5001))


def test_columns_are_found_by_heading(spark, tmp_path):
    path = str(tmp_path / "export")
    df = spark.createDataFrame(ROWS, "k string, n int, note string")
    for order in (["k", "n", "note"], ["note", "k", "n"]):
        write_csv_table(df.select(*order), path, one_file=True)
        got = read_csv_table(spark, path, ["note", "k"])
        assert got.columns == ["note", "k"]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted([(r[2], r[0]) for r in ROWS], key=repr)
    with pytest.raises(ValueError, match="batch"):
        read_csv_table(spark, path, ["k", "batch"])
