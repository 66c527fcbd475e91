"""Streaming ingest equals batch ingest, across a restart from its checkpoint."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patchledger.plans.ingest import ingest_frames, read_attempts, run_ingest
from patchledger.plans.lab import Lab
from patchledger.sources.tables import read_table
from patchledger.streaming import forms_stream
from patchledger.streaming.forms_stream import add_form_files, ingest_new_forms, ingest_new_forms_job


def test_stream_restart_equals_batch(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-")
    drop = os.path.join(work, "incoming")
    os.makedirs(drop)
    table = pq.read_table(os.path.join(base, "form_files.parquet"))
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    operators = read_table(spark, base, "rig_operators")
    out = os.path.join(work, "out")
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]),
                       os.path.join(drop, f"part-{i}.parquet"))
        if i >= 1:
            # a path delivered again in a later file is ingested once
            pq.write_table(table.slice(0, 5), os.path.join(drop, f"again-{i}.parquet"))
        ingest_new_forms(spark, drop, operators, out, max_files_per_trigger=1)
    streamed = read_attempts(spark, os.path.join(out, "attempts"))
    batch, _ = ingest_frames(Lab(spark, base))
    cols = [c for c in batch.columns]
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, batch.select(*cols).collect()), key=repr)


def test_a_repeated_batch_changes_nothing(spark, data_root, tmp_path):
    base, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    files, operators = read_table(spark, base, "form_files"), read_table(spark, base, "rig_operators")
    first, later = files.where("path < '/lab/forms/hct/2021'"), files.where("path > '/lab/forms/hct/2020'")

    def stored():
        return sorted(map(tuple, read_attempts(spark, f"{out}/attempts").collect()), key=repr)

    add_form_files(first, 0, operators, out)
    before = stored()
    add_form_files(first, 0, operators, out)
    assert stored() == before
    # Paths of the first batch come again in the second.
    for _ in range(2):
        add_form_files(later, 1, operators, out)
        paths = [r[0] for r in spark.read.parquet(f"{out}/attempts").select("form_path", "attempt").distinct().collect()]
        assert len(stored()) == len(paths) > len(before)


def form(version, array, *attempts, **fields):
    return json.dumps({"formVersion": version, "limsSpecName": "s", "date": "2021-03-04", array: [
        {"pipetteSpecName": name, "status": "SUCCESS"} for name in attempts]} | fields)


# Made-up forms: delivered again as they were or edited, empty, cut off, and without what a form needs.
ODD_FORMS = [(f"/lab/forms/{path}", dt.datetime(2021, 3, day), text) for path, day, text in (
    ("a_PS.json", 5, form("2.0.10", "pipettes", "a1", "a2")), ("a_PS.json", 5, form("2.0.10", "pipettes", "a1", "a2")),
    ("b_PS.json", 6, form("1.0.9", "pipettesPatchSeqPilot", "new")), ("b_PS.json", 5, form("2.0.10", "pipettes", "old")),
    ("c_PS.json", 5, form("2.0.10", "pipettes")), ("d_PS.json", 5, ""), ("e_PS.json", 5, None),
    ("f_PS.json", 5, '{"formVersion": "2.0'), ("g_PS.json", 5, form("2.0.10", "pipettes", "g1", limsSpecName=None)),
    ("h_PS.json", 5, form("2.0.10", "pipettes", "h1", date="someday")),
    ("i_PS.json", 5, form("2.0.10", "pipettesPatchSeqPilot", "i1")), ("j.txt", 5, form("2.0.10", "pipettes", "j1")))]
ODD_ATTEMPTS = [("a", 1, "a1"), ("a", 2, "a2"), ("b", 1, "new"), ("c", None, None)]
ODD_REJECTS = [("d", "bad_json"), ("e", "bad_json"), ("f", "bad_json"), ("g", "no_slice"), ("h", "bad_date"),
               ("i", "no_attempts")]


def odd_tables(spark):
    return (spark.createDataFrame(ODD_FORMS, "path string, modified_at timestamp_ntz, content string"),
            spark.createDataFrame([("Ada Example", "adae", "P1")], "name string, login string, p_user string"))


def ingested(spark, out):
    """The attempts and rejects in a folder, with the letter of each form."""
    letter = "substring_index(substring_index({}, '/', -1), '_', 1)"
    return [sorted(map(tuple, spark.read.parquet(f"{out}/{table}").selectExpr(letter.format(path), *columns).collect()))
            for table, path, columns in (("attempts", "form_path", ("attempt", "cell_id")), ("rejects", "path", ("reason",)))]


def test_the_forms_of_a_batch_are_parsed_once(spark, tmp_path, monkeypatch):
    plans, frames = [], forms_stream.ingested_frames

    def watched(*args):
        found = frames(*args)
        plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in found)
        return found

    monkeypatch.setattr(forms_stream, "ingested_frames", watched)
    files, operators = odd_tables(spark)
    add_form_files(files, 0, operators, str(tmp_path))
    assert ingested(spark, tmp_path) == [ODD_ATTEMPTS, ODD_REJECTS]
    # Both tables read what is kept, and no filter parses again.
    assert len(plans) == 2 and all("InMemoryRelation" in plan for plan in plans)
    assert not [line for plan in plans for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_batch_ingest_reads_each_file_once(spark, tmp_path, monkeypatch):
    for name, df in zip(("form_files", "rig_operators"), odd_tables(spark)):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    table, texts = Lab.form_files, spark.sparkContext.accumulator(0)

    def counted(text):
        texts.add(1)
        return text

    monkeypatch.setattr(Lab, "form_files", lambda lab: table(lab).withColumn("content", F.udf(counted)("content")))
    run_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    assert ingested(spark, tmp_path / "out") == [ODD_ATTEMPTS, ODD_REJECTS]
    assert texts.value == sum(path.endswith("PS.json") for path, *_ in ODD_FORMS)


@pytest.mark.parametrize("table", ["form_files.parquet", "form_files.parquet/part-0.parquet", "form_files/part-0.parquet"])
def test_form_table_as_a_file_or_a_folder(spark, tmp_path, table):
    # Made-up forms; those of the other table must not be read.
    forms = [(f"/lab/forms/ivscc/{name}_PS.json", dt.datetime(2021, 3, 6), json.dumps(
        {"formVersion": "2.0.10", "limsSpecName": name, "date": "2021-03-04 09:30:00 -07:00", "rigOperator": "adae",
         "pipettes": [{"pipetteSpecName": f"{name}.01", "status": "SUCCESS"}]})) for name in ("a", "b", "c")]
    names = ("path", "modified_at", "content")
    for file, rows in ((table, forms[:2]), ("form_files_old.parquet", forms[2:])):
        (tmp_path / file).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(dict(zip(names, map(list, zip(*rows))))), tmp_path / file)
    spark.createDataFrame([("Ada Example", "adae", "P1")], "name string, login string, p_user string").write.parquet(
        str(tmp_path / "rig_operators.parquet"))
    got = sorted(ingest_new_forms_job(spark, str(tmp_path)).collect())
    assert [r.cell_id for r in got] == ["a.01", "b.01"]
    assert got == sorted(run_ingest(spark, str(tmp_path)).collect())
