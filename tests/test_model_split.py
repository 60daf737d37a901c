"""Seeded split law, scaling law, class weights, metrics arithmetic and model reload."""

import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import ml
from marketlens.operators.codes import label_encode
from marketlens.session import shared_dir


def _rows(n, copies=0, seed=1):
    rng = random.Random(seed)
    rows = [(rng.randint(1, 12), rng.choice(["a", "B", None]), rng.random()) for _ in range(n)]
    rows += [(3, "dup", 0.5)] * copies
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("parts", [1, 6])
def test_split_is_exact_and_independent_of_partitioning(spark, parts):
    rows = _rows(997, copies=300)
    df = spark.createDataFrame(rows, "m int, t string, v double")
    split = ml.seeded_split(df.repartition(parts), 0.2, 42)
    got = split.collect()
    assert len(got) == len(rows)
    assert sum(r.is_test for r in got) == math.ceil(0.2 * len(rows))
    reference = sorted((tuple(r) for r in ml.seeded_split(df.coalesce(1), 0.2, 42).collect()), key=str)
    assert sorted((tuple(r) for r in got), key=str) == reference
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(rows, key=str)


def test_split_of_only_copies(spark):
    df = spark.createDataFrame([(1, "x", 1.0)] * 11, "m int, t string, v double")
    got = ml.seeded_split(df, 0.2, 42).collect()
    assert len(got) == 11 and sum(r.is_test for r in got) == 3


def test_scaling_law(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "a double, b double")
    sc = ml.fit_scaling(df, ["a", "b"])
    assert sc.mean["a"] == 4.0 and sc.scale["a"] == pytest.approx(3.5355339, rel=1e-6)
    assert sc.scale["b"] == 1.0


def test_balanced_weights_sum_to_rows(spark):
    df = spark.createDataFrame([(1,)] * 3 + [(0,)] * 9, "churn int")
    w = {r.churn: (r.rows, r.weight) for r in ml.class_weights(df).collect()}
    assert w[1] == (3, 2.0) and w[0] == (9, pytest.approx(12 / 18))
    assert sum(rows * weight for rows, weight in w.values()) == pytest.approx(12)


def test_classification_metrics_arithmetic(spark):
    pairs = [(1, 1)] * 2 + [(1, 0)] + [(0, 1)] + [(0, 0)] * 4
    df = spark.createDataFrame(pairs, "a int, p int")
    got = {r.metric: r.value for r in ml.classification_metrics(df, "a", "p").collect()}
    assert got["accuracy"] == 0.75
    assert got["precision"] == pytest.approx(2 / 3) and got["recall"] == pytest.approx(2 / 3)
    assert got["f1"] == pytest.approx(2 / 3) and got["roc_auc"] == pytest.approx((2 / 3 + 0.8) / 2)


def test_regression_metrics_arithmetic(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 3.0)], "y double, p double")
    got = {r.metric: r.value for r in ml.regression_metrics(df, "y", "p").collect()}
    assert got["mae"] == pytest.approx(1.0) and got["rmse"] == pytest.approx(math.sqrt(5 / 3))
    assert got["r2"] == pytest.approx(1 - (5 / 3) / (8 / 3))


def _learnable(spark, n=600, seed=4):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        price, freight = rng.uniform(5, 200), rng.uniform(1, 40)
        rows.append((rng.randint(1, 12), 2018, rng.choice([None, 3.0, 10.0]), round(price + freight, 2), price * 1.1,
                     rng.randint(1, 6), price, freight, 100.0, 10.0, 10.0, 10.0, rng.choice([None, 1, 5]),
                     rng.choice(["delivered", "shipped"]), "credit_card", rng.choice(["SP", "RJ"]), "MG",
                     "casa", 1 if price < 60 else 0))
    schema = ("order_month int, order_year int, delivery_time double, total_order_value double, payment_value double, "
              "payment_installments int, price double, freight_value double, product_weight_g double, "
              "product_length_cm double, product_height_cm double, product_width_cm double, review_score int, "
              "order_status string, payment_type string, customer_state string, seller_state string, "
              "product_category_name string, churn int")
    return spark.createDataFrame(rows, schema)


def test_forest_learns_and_reloads_exactly(spark, tmp_path):
    raw = _learnable(spark)
    enc = ml.fit_encoding(raw)
    split = ml.seeded_split(raw, 0.2, 42).cache()
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    sc = ml.fit_scaling(ml.apply_encoding(train, enc))
    spec = ml.ForestSpec("sales", "total_order_value", "regressor", 20, 8, subset="all")
    model = ml.train_forest(spec, train, enc, sc)
    before = ml.prediction_column(model, test, "pred", "regressor")
    metrics = {r.metric: r.value for r in ml.regression_metrics(before, "total_order_value", "pred").collect()}
    assert metrics["r2"] > 0.9
    path = str(tmp_path / "model")
    model.write().save(path)
    after = ml.prediction_column(ml.PipelineModel.load(path), test, "pred", "regressor")
    assert sorted(r.pred for r in before.collect()) == sorted(r.pred for r in after.collect())
    imp = ml.feature_importance(spark, "sales", model).collect()
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9 and {r.rank for r in imp} == set(range(1, 17))


def test_churn_classifier_beats_majority(spark):
    raw = _learnable(spark, seed=9)
    enc = ml.fit_encoding(raw)
    split = ml.seeded_split(raw, 0.2, 42).cache()
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    sc = ml.fit_scaling(ml.apply_encoding(train, enc))
    spec = ml.ForestSpec("churn", "churn", "classifier", 20, 6, subset="sqrt")
    scored = ml.prediction_column(ml.train_forest(spec, train, enc, sc), test, "pred", "classifier")
    got = {r.metric: r.value for r in ml.classification_metrics(scored, "churn", "pred").collect()}
    majority = max(test.where("churn = 1").count(), test.where("churn = 0").count()) / test.count()
    assert got["accuracy"] > majority and got["roc_auc"] > 0.8


def test_codes_follow_code_point_order(spark):
    shared_dir(spark)
    df = _learnable(spark, n=5).limit(0).unionByName(
        spark.createDataFrame([(s,) for s in ("b", "B", "a")], "order_status string"), allowMissingColumns=True)
    enc = ml.fit_encoding(df)
    assert enc.codes["order_status"] == ("B", "a", "b")
    coded = [r.order_status for r in ml.apply_encoding(df, enc).collect()]
    assert coded == [2, 0, 1]
    assert sorted(r.order_status for r in ml.encoded_frame(df).collect()) == [0, 1, 2]


def test_any_number_of_texts_is_coded(spark):
    """Codes of 200,000 texts, some repeated, some null, beside a column that has few."""
    shared_dir(spark)
    count = 200_000
    made_up = spark.range(count + 1000).select((F.col("id") % count).alias("id"), F.concat(F.lit("t"), F.lpad(F.reverse((F.col("id") % count).cast("string")), 7, "x")).alias("text"),
                                               F.when(F.col("id") % 3 > 0, F.when(F.col("id") % 3 == 1, "é").otherwise("Z")).alias("few"), F.lit("clash").alias("code"))
    coded = {row.id: (row.text, row.few) for row in label_encode(made_up, ["text", "few"]).collect()}
    texts = sorted({f"t{str(i)[::-1].rjust(7, 'x')}": i for i in range(count)}.items())
    assert len(coded) == count and all(coded[i][0] == place for place, (_, i) in enumerate(texts))
    assert [coded[i][1] for i in (3000, 3001, 3002)] == [None, 1, 0]
