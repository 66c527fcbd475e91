import pyarrow.parquet as pq

from patchledger.operators import qc
from patchledger.plans import metrics


def test_a_cell_sequenced_twice_has_one_result(spark):
    rows = [("c1", "batch1", "VISp", "Pass"), ("c1", "batch2", None, "Fail"), ("c2", None, None, None)]
    table = spark.createDataFrame(rows, "cell_name string, batch_vendor_name string,"
                                        " patchseq_roi string, rna_amplification_pass_fail string")
    assert sorted(map(tuple, qc.one_result_per_cell(table).collect())) == [rows[1], rows[2]]


def test_metrics_carry_the_features_of_each_cell(spark, sf001):
    table = pq.read_table(f"{sf001}/ephys_features.parquet").to_pylist()
    features = {row.pop("specimen_id"): row for row in table}
    names = list(table[0])
    rows = metrics.recording_qc_metrics(spark, sf001).select("cell_id", *names).collect()
    assert len(names) == 48 and any(r.cell_id in features for r in rows)
    for r in rows:
        assert [r[n] for n in names] == [features.get(r.cell_id, {}).get(n) for n in names]
