"""Model preparation, random forests and their evaluation with MLlib.

The three models share one frame of 16 inputs.  Their targets are weaker
than their names: the "sales" model predicts price + freight of a line with
both terms among its inputs (so it scores almost perfectly), the "demand"
model predicts the calendar month number, and the churn label comes from
the person's RFM segment while the split is per row, so one person can sit
on both sides.  Medians and text codes are fitted on all rows before the
split; scaling is fitted on training rows only.

Fitted preprocessing (medians, codes, scaling) is written as literals into
a ``SQLTransformer`` stage in front of each forest, so a saved
``PipelineModel`` scores raw model rows without any custom class.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .codes import label_encode
from .forest import fit_forest
from .stats import median_of, values_at_ranks

TEXT_INPUTS = ("order_status", "payment_type", "customer_state", "seller_state", "product_category_name")
MODEL_COLUMNS = (
    "order_month", "order_year", "delivery_time", "total_order_value", "payment_value", "payment_installments",
    "price", "freight_value", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "review_score", *TEXT_INPUTS,
)
INPUTS = (
    "order_year", "delivery_time", "payment_value", "payment_installments", "price", "freight_value",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm", "review_score",
    *TEXT_INPUTS,
)
MEDIAN_FILLED = ("delivery_time", "review_score")
MAX_CODES = 100_000


# ---------------------------------------------------------------- preparation

@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing: medians of two inputs and sorted text codes."""
    medians: Mapping[str, float | None]
    codes: Mapping[str, tuple[str, ...]]


def _sizes(raw: DataFrame, *counted: str):
    return raw.agg(*[F.count(c).alias(f"n_{c}") for c in MEDIAN_FILLED],
                   *[F.approx_count_distinct(c).alias(f"d_{c}") for c in (*MEDIAN_FILLED, *counted)]).first()


def _medians(raw: DataFrame, sizes) -> dict[str, float | None]:
    medians = {}
    for c in MEDIAN_FILLED:
        m = median_of(raw, c, known=(int(sizes[f"n_{c}"]), max(1, int(sizes[f"d_{c}"]))))
        medians[c] = None if m is None else float(m)
    return medians


def encoded_frame(raw: DataFrame) -> DataFrame:
    """Model rows with medians filled and text inputs coded, however many distinct texts there are."""
    filled = median_sql(_medians(raw, _sizes(raw)))
    return label_encode(raw.withColumns({c: F.expr(e) for c, e in filled.items()}), TEXT_INPUTS)


def fit_encoding(raw: DataFrame) -> Encoding:
    """Medians of delivery time and review score, and each text input's sorted distinct values.

    Codes are the 0-based position of a text among its column's distinct
    values in code-point order (``'B' < 'a' < 'b'``).  The value lists travel
    with the models, so their size is checked.
    """
    sizes = _sizes(raw, *TEXT_INPUTS)
    too_big = {c: sizes[f"d_{c}"] for c in TEXT_INPUTS if sizes[f"d_{c}"] > MAX_CODES}
    if too_big:
        raise ValueError(f"too many distinct values for a model to carry: {too_big}")
    medians = _medians(raw, sizes)
    distinct = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in TEXT_INPUTS])).alias("e")
    ).select("e.*").where(F.col("v").isNotNull()).distinct()
    values: dict[str, list[str]] = {c: [] for c in TEXT_INPUTS}
    for row in distinct.collect():
        values[row["c"]].append(row["v"])
    return Encoding(medians, {c: tuple(sorted(v)) for c, v in values.items()})


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def median_sql(medians: Mapping[str, float | None]) -> dict[str, str]:
    """SQL expressions that fill the nulls of a column with its median."""
    out = {}
    for c in MEDIAN_FILLED:
        med = medians[c]
        out[c] = f"coalesce(CAST({c} AS DOUBLE), {_sql_double(med) if med is not None else 'CAST(NULL AS DOUBLE)'})"
    return out


def encoding_sql(enc: Encoding) -> dict[str, str]:
    """SQL expressions applying the fitted encoding to raw model columns."""
    out = median_sql(enc.medians)
    for c in TEXT_INPUTS:
        vals = enc.codes[c]
        if vals:
            pairs = ", ".join(f"{_sql_string(v)}, {i}" for i, v in enumerate(vals))
            out[c] = f"CAST(try_element_at(map({pairs}), {c}) AS INT)"
        else:
            out[c] = "CAST(NULL AS INT)"
    return out


def apply_encoding(raw: DataFrame, enc: Encoding) -> DataFrame:
    """Model rows with medians filled and text inputs coded; other nulls stay."""
    exprs = encoding_sql(enc)
    return raw.withColumns({c: F.expr(e) for c, e in exprs.items()})


def model_rows(master: DataFrame) -> DataFrame:
    """The 18 model columns and ``churn`` of a labelled master table, raw."""
    return master.select(*MODEL_COLUMNS, "churn")


# ---------------------------------------------------------------- split

def _content_hash(cols: Sequence[str], *salt) -> Column:
    parts = [F.lit(s) for s in salt]
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def _literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
    return F.lit(value).cast(dtype)


def seeded_split(frame: DataFrame, test_fraction: float = 0.2, seed: int = 42, flag: str = "is_test") -> DataFrame:
    """Mark exactly ``ceil(test_fraction·n)`` rows as test, decided by seed and content only.

    Each row gets a 128-bit key from two seeded hashes of its values (null
    flags included, so rows that differ only in where a null sits differ).
    The rows with the smallest keys are the test rows: one distributed
    selection finds the key at the cut, with no global sort.  Identical rows
    share a key and are interchangeable, so when a group of copies straddles
    the cut its rows are re-emitted from one representative as ``t`` test and
    ``c − t`` train copies, generated in parallel with ``range``.
    """
    cols = frame.columns
    keyed = frame.withColumns({"_h1": _content_hash(cols, "split-a", seed),
                               "_h2": _content_hash(cols, "split-b", seed)})
    n, at = values_at_ranks(keyed, ["_h1", "_h2"],
                            lambda n: [math.ceil(test_fraction * n)] if math.ceil(test_fraction * n) >= 1 else [])
    m = math.ceil(test_fraction * n)
    if m == 0:
        return frame.withColumn(flag, F.lit(False))
    h1, h2 = at[m]
    below = (F.col("_h1") < h1) | ((F.col("_h1") == h1) & (F.col("_h2") < h2))
    equal = (F.col("_h1") == h1) & (F.col("_h2") == h2)
    counts = keyed.agg(F.count_if(below).alias("b"), F.count_if(equal).alias("e")).first()
    t, c = m - int(counts["b"]), int(counts["e"])
    if t == c:
        return keyed.withColumn(flag, below | equal).drop("_h1", "_h2")
    rest = keyed.where(~equal).withColumn(flag, below).drop("_h1", "_h2")
    rep = keyed.where(equal).drop("_h1", "_h2").first()
    spark = frame.sparkSession
    fields = frame.schema.fields

    def copies(k: int, is_test: bool) -> DataFrame:
        return spark.range(k).select(*[_literal(rep[f.name], f.dataType).alias(f.name) for f in fields],
                                     F.lit(is_test).alias(flag))

    out = rest
    if t > 0:
        out = out.unionByName(copies(t, True))
    out = out.unionByName(copies(c - t, False))
    return out


# ---------------------------------------------------------------- scaling and weights

@dataclass(frozen=True)
class Scaling:
    """Train-only centring mean and scale (population std, 1 when 0) of each input."""
    mean: Mapping[str, float]
    scale: Mapping[str, float]


def fit_scaling(train: DataFrame, inputs: Sequence[str] = INPUTS) -> Scaling:
    aggs = []
    for c in inputs:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    mean, scale = {}, {}
    for c in inputs:
        mu, sd = row[f"m_{c}"], row[f"s_{c}"]
        mean[c] = 0.0 if mu is None else float(mu)
        scale[c] = 1.0 if (sd is None or sd == 0) else float(sd)
    return Scaling(mean, scale)


def scaling_frame(spark, scaling: Scaling, inputs: Sequence[str] = INPUTS) -> DataFrame:
    rows = [(c, i + 1, scaling.mean[c], scaling.scale[c]) for i, c in enumerate(inputs)]
    return spark.createDataFrame(rows, "feature string, position int, mean double, scale double")


def class_weights(train: DataFrame, label: str = "churn") -> DataFrame:
    """Balanced weight ``n / (classes × rows)`` per label value present in training rows."""
    counts = train.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    stats = counts.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n, k = int(stats["n"] or 0), int(stats["k"] or 0)
    return counts.withColumn("weight", F.lit(float(n)) / (F.lit(float(k)) * F.col("rows").cast("double")))


# ---------------------------------------------------------------- models

@dataclass(frozen=True)
class ForestSpec:
    """Settings of one forest."""
    name: str
    target: str
    kind: str                     # "classifier" or "regressor"
    num_trees: int
    max_depth: int
    min_instances: int = 1
    weighted: bool = False
    subset: str = "auto"
    max_bins: int = 128


# Depth bounds every tree on any input: baseline forests stop at depth 12, that
# is 8,191 nodes a tree, and tuned ones at depth 10 with two rows per leaf.  Regressors
# weigh every input at each split and use 32 bins, which keeps the sales model
# above R² 0.99 while quartering the sums that each level needs.
FORESTS = {
    "train_churn_baseline": ForestSpec("train_churn_baseline", "churn", "classifier", 100, 12, subset="sqrt"),
    "train_churn_tuned": ForestSpec("train_churn_tuned", "churn", "classifier", 200, 10, 2, weighted=True, subset="sqrt"),
    "train_sales_forecast": ForestSpec("train_sales_forecast", "total_order_value", "regressor", 100, 12, subset="all",
                                       max_bins=32),
    "train_sales_tuned": ForestSpec("train_sales_tuned", "total_order_value", "regressor", 200, 10, 2, subset="all",
                                    max_bins=32),
    "train_demand_forecast": ForestSpec("train_demand_forecast", "order_month", "regressor", 100, 12, subset="all",
                                        max_bins=32),
    "train_demand_tuned": ForestSpec("train_demand_tuned", "order_month", "regressor", 200, 10, 2, subset="all",
                                     max_bins=32),
}
BASELINES = ("train_churn_baseline", "train_sales_forecast", "train_demand_forecast")
TUNED = ("train_churn_tuned", "train_sales_tuned", "train_demand_tuned")


def preprocessing_stage(enc: Encoding, scaling: Scaling, inputs: Sequence[str] = INPUTS) -> SQLTransformer:
    """One SQL stage: fill medians, code text, scale by train statistics; a still-missing
    input becomes 0, the training mean after scaling."""
    coded = encoding_sql(enc)
    exprs = []
    for c in inputs:
        base = coded.get(c, f"CAST({c} AS DOUBLE)")
        exprs.append(f"coalesce((CAST({base} AS DOUBLE) - {_sql_double(scaling.mean[c])}) / "
                     f"{_sql_double(scaling.scale[c])}, CAST(0.0 AS DOUBLE)) AS _z_{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def forest_estimator(spec: ForestSpec, seed: int = 42):
    """The MLlib estimator that holds a forest's settings."""
    common = dict(featuresCol="features", labelCol="_label", numTrees=spec.num_trees, maxDepth=spec.max_depth,
                  minInstancesPerNode=spec.min_instances, featureSubsetStrategy=spec.subset, seed=seed,
                  maxBins=spec.max_bins)
    if spec.kind == "classifier":
        return RandomForestClassifier(predictionCol="prediction", probabilityCol="probability",
                                      rawPredictionCol="raw_prediction", **common)
    return RandomForestRegressor(predictionCol="prediction", **common)


def train_forest(spec: ForestSpec, train: DataFrame, enc: Encoding, scaling: Scaling,
                 weights: DataFrame | None = None, seed: int = 42) -> PipelineModel:
    """Fit one forest on training rows and return it with its preprocessing as one pipeline."""
    prep = preprocessing_stage(enc, scaling)
    assembler = VectorAssembler(inputCols=[f"_z_{c}" for c in INPUTS], outputCol="features")
    rows = train.where(F.col(spec.target).isNotNull())
    by_class = {int(r[0]): r[1] for r in weights.select(spec.target, "weight").collect()} if spec.weighted and weights is not None else None
    inputs = [f"_z_{c}" for c in INPUTS]
    coded = prep.transform(rows).select(*inputs, F.col(spec.target).cast("double").alias("_label"))
    model = fit_forest(forest_estimator(spec, seed), coded, inputs, "_label", by_class)
    return PipelineModel(stages=[prep, assembler, model])


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows; ``prediction`` is the class label or the mean of the trees."""
    scored = model.transform(rows)
    drop = [c for c in scored.columns if c.startswith("_z_") or c in ("features", "probability", "raw_prediction")]
    return scored.drop(*drop)


def classification_metrics(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Accuracy, precision, recall, F1 of class 1 and hard-label ROC-AUC; 0 on a zero denominator."""
    a, p = F.col(actual).cast("int"), F.col(predicted).cast("int")
    counts = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull()).agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 1) & (p == 0)).alias("fn"))

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    values = counts.select(
        ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"), precision.alias("precision"), recall.alias("recall"),
        F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall)).alias("f1"),
        ((recall + ratio(tn, tn + fp)) / 2).alias("roc_auc"))
    return _long_metrics(values, ["accuracy", "precision", "recall", "f1", "roc_auc"])


def regression_metrics(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """MAE, RMSE and R² (null when the actual values do not vary)."""
    y, yhat = F.col(actual).cast("double"), F.col(predicted).cast("double")
    e = y - yhat
    stats = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull()).agg(
        F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.var_pop(y).alias("var"))
    values = stats.select("mae", F.sqrt("mse").alias("rmse"),
                          F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"))
    return _long_metrics(values, ["mae", "rmse", "r2"])


def _long_metrics(one_row: DataFrame, names: Sequence[str]) -> DataFrame:
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names]
    return one_row.select(F.explode(F.array(*entries)).alias("e")).select("e.metric", "e.value")


def feature_importance(spark, name: str, model: PipelineModel, inputs: Sequence[str] = INPUTS) -> DataFrame:
    """Impurity importances of a fitted forest by input, ranked (ties by input order)."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    order = sorted(range(len(inputs)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(name, inputs[i], float(values[i]), rank[i]) for i in range(len(inputs))]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def prediction_column(model: PipelineModel, rows: DataFrame, name: str, kind: str) -> DataFrame:
    scored = predictions(model, rows)
    value = F.col("prediction").cast("int") if kind == "classifier" else F.col("prediction").cast("double")
    return scored.withColumn(name, value).drop("prediction")


__all__ = ["Encoding", "Scaling", "ForestSpec", "FORESTS", "BASELINES", "TUNED", "INPUTS", "MODEL_COLUMNS",
           "TEXT_INPUTS", "fit_encoding", "apply_encoding", "encoded_frame", "model_rows", "seeded_split", "fit_scaling",
           "scaling_frame", "class_weights", "train_forest", "predictions", "classification_metrics",
           "regression_metrics", "feature_importance", "prediction_column"]
