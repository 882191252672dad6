import pytest
from pyspark.sql import functions as F

from spendflow.operators import spend
from spendflow.operators.layouts import Slot, read_layout
from spendflow.plans import spend as jobs

FULL20 = [
    Slot(i + 1, d, m)
    for i, (d, m) in enumerate(
        [("city", c) for c in ["北京", "上海", "广州", "深圳", "杭州", "成都", "武汉", "南京"]]
        + [("gender", g) for g in ["男", "女"]]
        + [("payment", p) for p in ["银联", "支付宝", "微信", "现金"]]
        + [("goods_type", g) for g in ["交通", "餐饮", "娱乐", "教育", "住房", "其他"]]
    )
]

# Seven hand-made rows; 西安 is in no layout, batch 1 is absent on purpose.
SEVEN = [
    (0, 0, "u1", "北京", "男", "餐饮", "微信", "10.10"),
    (0, 1, "u2", "上海", "女", "交通", "现金", "20.20"),
    (0, 2, "u1", "北京", "男", "娱乐", "支付宝", "10.10"),
    (2, 0, "u3", "杭州", "女", "住房", "银联", "100.00"),
    (2, 1, "u4", "西安", "男", "其他", "现金", "5.05"),
    (2, 2, None, None, "女", "教育", "微信", "7.00"),
    (2, 3, "u2", "上海", "女", "娱乐", "微信", None),
]


@pytest.fixture
def seven(spark):
    return spark.createDataFrame(
        SEVEN,
        "batch_id long, seq long, user_id string, city string, gender string, goods_type string, payment string, amount string",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))


def vectors(df):
    out = {}
    for r in df.orderBy("batch_id", "slot").collect():
        out.setdefault(r.batch_id, []).append(float(r.total_amount))
    return out


def test_seven_rows_full20(seven):
    v = vectors(spend.spend_vector(seven, FULL20))
    assert v[0] == [20.2, 20.2, 0, 0, 0, 0, 0, 0, 20.2, 20.2, 0, 10.1, 10.1, 20.2, 20.2, 10.1, 10.1, 0, 0, 0]
    assert v[2] == [0, 0, 0, 0, 100.0, 0, 0, 0, 5.05, 107.0, 100.0, 0, 7.0, 5.05, 0, 0, 0, 7.0, 100.0, 5.05]
    assert set(v) == {0, 2}


def test_gap_filled_adds_zero_batch(seven):
    rows = spend.gap_filled_spend_vector(seven, FULL20).where("batch_id = 1").collect()
    assert len(rows) == 20
    assert all(r.filled and float(r.total_amount) == 0 for r in rows)


def test_spend_vector_plan_is_one_scan_one_shuffle(spark, sf0001):
    plan = jobs.spend_vector(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<batch_id:bigint,gender:string,city:string,goods_type:string,amount:decimal(18,2),payment:string>" in plan


def test_read_layout_rejects_unknown_dimension(spark):
    bad = spark.createDataFrame([("x", 1, "colour", "red")], "layout string, slot int, dimension string, member string")
    with pytest.raises(ValueError):
        read_layout(bad, "x")
