import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbtide.operators.metrics import roc_auc
from ebbtide.operators.ranking import exact_quantiles, row_ranks, running_totals


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    # many ties and one hot value holding a third of the rows
    return [(i, rnd.choice([0, 1]), (7.0 if i % 3 == 0 else float(rnd.randint(0, 40))))
            for i in range(n)]


def test_running_totals_equal_a_plain_window(spark):
    df = spark.createDataFrame(_rows(), "id long, g int, v double")
    vt = df.groupBy("g", "v").agg(F.count("*").alias("n"))
    for desc in (False, True):
        got = running_totals(vt, ["g"], ["v"], ["n"], descending=desc)
        o = F.col("v").desc() if desc else F.col("v").asc()
        w = Window.partitionBy("g").orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
        exp = vt.withColumn("e", F.sum("n").over(w))
        bad = got.join(exp, ["g", "v"]).where(F.col("n_cum") != F.col("e")).count()
        assert bad == 0
        assert got.count() == vt.count()


def test_row_ranks_match_row_number(spark):
    df = spark.createDataFrame(_rows(), "id long, g int, v double")
    for desc in (False, True):
        got = row_ranks(df, "v", "id", by=["g"], descending=desc)
        o = F.col("v").desc() if desc else F.col("v").asc()
        w = Window.partitionBy("g").orderBy(o, F.col("id").asc())
        exp = df.withColumn("e", F.row_number().over(w))
        assert got.count() == df.count()
        assert got.join(exp, ["id"]).where(F.col("rank") != F.col("e")).count() == 0


def test_exact_quantiles_linear_interpolation(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0)], "f string, v double")
    got = {r["f"]: (r["q_0"], r["q_1"]) for r in exact_quantiles(df, "f", "v", [0.5, 0.99]).collect()}
    assert abs(got["a"][0] - 2.5) < 1e-12
    assert abs(got["a"][1] - 9.79) < 1e-9
    assert got["b"] == (5.0, 5.0)


def test_ranks_with_null_values_null_groups_and_string_ids(spark):
    rnd = random.Random(1)
    rows = [(f"id{i}", rnd.choice(["a", "b", None]), None if i % 10 == 0 else 5.0 if i % 3 == 0 else rnd.random()) for i in range(600)]
    df = spark.createDataFrame(rows, "id string, g string, v double").repartition(5)
    for desc in (False, True):
        got = {r["id"]: r["rank"] for r in row_ranks(df, "v", "id", by=["g"], descending=desc).collect()}
        w = Window.partitionBy("g").orderBy(F.col("v").desc() if desc else F.col("v").asc(), "id")
        assert got == {r["id"]: r["e"] for r in df.withColumn("e", F.row_number().over(w)).collect()}


def test_auc_of_a_null_group_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, 0.9, 1), (None, 0.1, 0), ("a", 0.2, 1), ("a", 0.8, 0)], "g string, s double, y int")
    assert {r["g"]: r["auc"] for r in roc_auc(df, "s", "y", by=["g"]).collect()} == {None: 1.0, "a": 0.0}
    assert row_ranks(df.limit(0), "s", "g").count() == 0
