import datetime as dt

from patchledger.operators import attempts as att
from patchledger.operators import registry as reg


def test_report_order_without_exchange_reuse(spark):
    tubes = spark.range(0, 40000, 1, 8).selectExpr(
        "id", "concat('P', id % 97) as tube_id",
        "date_add(date'2020-01-01', cast(id % 50 as int)) as tube_date",
        "'P1S4' as prefix", "cast(id % 13 as int) as tube_number")
    settings = {"spark.sql.exchange.reuse": "false",
                "spark.sql.execution.rangeExchange.sampleSizePerPartition": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    got = reg.order_report(tubes).join(tubes.drop("tube_id"), "id").orderBy("position").collect()
    for k, v in before.items():
        spark.conf.set(k, v)
    assert [r.position for r in got] == list(range(1, 40001))
    keys = [(-r.tube_date.toordinal(), r.tube_number, r.tube_id, r.id) for r in got]
    assert keys == sorted(keys)


def test_cohorts_by_tube_number_and_prefix(spark):
    # Made-up tubes: the number range decides between the teams.
    low, high = reg.rules.HCT_RANGES[0]
    inside, outside = f"P1S4_200422_{low:03d}_A01", "P1S4_200422_001_A01"
    cells = spark.createDataFrame([(inside,), (outside,), (None,)], "tube_id string")
    got = {r.tube_id: (r.cohort, r.report_date) for r in reg.select_cohort(cells).collect()}
    day = dt.date(2020, 4, 22)
    assert got == {inside: ("hct", day), outside: ("ivscc", day)}


def test_conform_schema_fills_absent_fields(spark):
    df = spark.sql("select 'f' as form_path, 1 as attempt, named_struct('x', 5) as a")
    spec = (("form_path", "form_path", None), ("attempt", "attempt", None), ("x", "a.x", None),
            ("y", "a.y", None), ("kind", None, "old"))
    out = att.conform_schema(df, spec)
    assert out.columns == ["form_path", "attempt", "x", "y", "kind"]
    assert tuple(out.first()) == ("f", 1, "5", None, "old")
