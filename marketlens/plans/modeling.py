"""Model jobs: model rows, split, scaling, weights, forests, metrics, saving and scoring."""

from __future__ import annotations

import gc
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins
from ..operators import ml
from ..session import lasting_dir, shared_dir
from ..sources.versions import current_version, new_version, publish
from . import prepared
from .segmentation import notebook_persons


@dataclass
class ModelData:
    """Raw model rows with their split, and the preprocessing fitted on them."""
    split_raw: DataFrame      # raw model columns, churn and is_test, checkpointed
    encoding: ml.Encoding
    scaling: ml.Scaling

    @property
    def train(self) -> DataFrame:
        return self.split_raw.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.split_raw.where(F.col("is_test"))

    def coded(self, rows: DataFrame) -> DataFrame:
        return ml.apply_encoding(rows, self.encoding)


def labelled_master(spark: SparkSession, folder: str) -> DataFrame:
    """Notebook master rows with the churn label of their person."""
    src = prepared.load(spark, folder, *prepared.REFRESH_TABLES)
    return joins.attach_churn_label(prepared.master_table_notebook(src), notebook_persons(src))


def raw_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ml.model_rows(labelled_master(spark, folder))


def prepare(spark: SparkSession, folder: str, seed: int = 42) -> ModelData:
    """Fit medians and codes on all rows, split 80/20 by seed and content, fit scaling on train rows."""
    shared_dir(spark)
    raw = raw_model_rows(spark, folder).checkpoint(eager=True)
    encoding = ml.fit_encoding(raw)
    split = ml.seeded_split(raw, 0.2, seed)
    split_raw = split.repartition(training_partitions(spark, raw)).checkpoint(eager=True)
    scaling = ml.fit_scaling(ml.apply_encoding(split_raw.where(~F.col("is_test")), encoding))
    return ModelData(split_raw, encoding, scaling)


ROWS_PER_TRAINING_PARTITION = 250_000


def training_partitions(spark: SparkSession, rows: DataFrame) -> int:
    """Partitions for the training rows: every core busy, none larger than a few hundred thousand rows.

    Rows are prepared and binned by partition, so a small frame that adaptive
    execution coalesced into one partition would otherwise use a single core.
    """
    n = rows.count()
    return max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_TRAINING_PARTITION))


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 model columns and churn per notebook master row, medians filled and text coded."""
    shared_dir(spark)
    return ml.encoded_frame(raw_model_rows(spark, folder).checkpoint())


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows with ``is_test``: exactly ceil(0.2·n) test rows, chosen by seed 42 and content."""
    data = prepare(spark, folder)
    return data.coded(data.split_raw)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Per input: the train-only mean and population deviation (1 when 0) used for scaling."""
    return ml.scaling_frame(spark, prepare(spark, folder).scaling)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced churn class weights over training rows."""
    return ml.class_weights(prepare(spark, folder).train).select("churn", "rows", "weight")


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the rule ``review_score <= 2`` predicting churn, over all model rows."""
    frame = model_frame(spark, folder)
    scored = frame.withColumn("_rule", F.when(F.col("review_score") <= 2, 1).otherwise(0))
    return ml.classification_metrics(scored, "churn", "_rule")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and R² of price as a stand-in prediction of total order value."""
    frame = model_frame(spark, folder).where(F.col("total_order_value").isNotNull() & F.col("price").isNotNull())
    return ml.regression_metrics(frame, "total_order_value", "price")


def fit(spec: ml.ForestSpec, data: ModelData) -> ml.PipelineModel:
    weights = ml.class_weights(data.train, spec.target) if spec.weighted else None
    return ml.train_forest(spec, data.train, data.encoding, data.scaling, weights)


def evaluate(spark: SparkSession, spec: ml.ForestSpec, model: PipelineModel, data: ModelData) -> DataFrame:
    """Test-row metrics of one fitted forest as ``model, metric, value``."""
    scored = ml.predictions(model, data.test.where(F.col(spec.target).isNotNull()))
    if spec.kind == "classifier":
        metrics = ml.classification_metrics(scored, spec.target, "prediction")
    else:
        metrics = ml.regression_metrics(scored, spec.target, "prediction")
    rows = [(spec.name, r["metric"], r["value"]) for r in metrics.collect()]
    return spark.createDataFrame(rows, "model string, metric string, value double")


def _train_and_score(name: str):
    spec = ml.FORESTS[name]

    def job(spark: SparkSession, folder: str) -> DataFrame:
        data = prepare(spark, folder)
        model = fit(spec, data)
        metrics = evaluate(spark, spec, model, data)
        release(model)
        return metrics

    job.__name__ = name
    job.__doc__ = (f"Train the {spec.num_trees}-tree forest of {spec.target} "
                   f"(depth ≤ {spec.max_depth}) on training rows and report its test metrics.")
    return job


train_churn_baseline = _train_and_score("train_churn_baseline")
train_churn_tuned = _train_and_score("train_churn_tuned")
train_sales_forecast = _train_and_score("train_sales_forecast")
train_sales_tuned = _train_and_score("train_sales_tuned")
train_demand_forecast = _train_and_score("train_demand_forecast")
train_demand_tuned = _train_and_score("train_demand_tuned")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importances of the three baseline forests, ranked per model."""
    data = prepare(spark, folder)
    rows = []
    for name in ml.BASELINES:
        model = fit(ml.FORESTS[name], data)
        rows += [tuple(r) for r in ml.feature_importance(spark, name, model, ml.INPUTS).collect()]
        release(model)
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def release(model) -> None:
    """Drop a fitted model so its trees leave the driver heap before the next one is built."""
    del model
    gc.collect()


def train_and_save_models(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Train the six forests, write metrics and importances, save the tuned models
    with their preprocessing, and return the metrics of all six."""
    version = new_version(out_dir or lasting_dir(spark, "models", folder))
    data = prepare(spark, folder)
    metrics, importances = [], []
    for name, spec in ml.FORESTS.items():
        model = fit(spec, data)
        metrics.append(evaluate(spark, spec, model, data))
        if name in ml.BASELINES:
            importances.append(ml.feature_importance(spark, name, model, ml.INPUTS))
        if name in ml.TUNED:
            model.write().save(f"{version}/{name}")
        release(model)
    reduce(DataFrame.unionByName, importances).write.parquet(f"{version}/feature_importance")
    reduce(DataFrame.unionByName, metrics).coalesce(1).write.parquet(f"{version}/metrics")
    publish(spark, version)
    return spark.read.parquet(f"{version}/metrics")


def score_with_saved_models(spark: SparkSession, folder: str, models_dir: str | None = None) -> DataFrame:
    """Reload the saved tuned models and score every model row: churn class, order value, month.

    Uses the newest complete model set saved for ``folder``, by this session or
    an earlier one, and trains one first when there is none.
    """
    root = models_dir or lasting_dir(spark, "models", folder)
    saved = current_version(spark, root)
    if saved is None:
        train_and_save_models(spark, folder, root)
        saved = current_version(spark, root)
    data = prepare(spark, folder)
    rows = data.split_raw
    for name, column in (("train_churn_tuned", "churn_pred"), ("train_sales_tuned", "sales_pred"),
                         ("train_demand_tuned", "demand_pred")):
        model = PipelineModel.load(f"{saved}/{name}")
        rows = ml.prediction_column(model, rows, column, ml.FORESTS[name].kind)
    return data.coded(rows).select(*ml.MODEL_COLUMNS, "churn", "is_test", "churn_pred", "sales_pred", "demand_pred")


#: Model scores that a business summary quotes: metric name -> forest and its test metric.
SUMMARY_SCORES = {
    "churn_recall": ("train_churn_tuned", "recall"),
    "sales_r2": ("train_sales_tuned", "r2"),
    "demand_r2": ("train_demand_tuned", "r2"),
}


def summary_with_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The figures of a written business summary: revenue, segments, churn and how well the tuned forests do.

    Figures stand in ``value``; scores on test rows, from forests trained on
    the current tables, in ``model_score``.
    """
    data = prepare(spark, folder)
    scores = []
    for metric, (name, measure) in SUMMARY_SCORES.items():
        model = fit(ml.FORESTS[name], data)
        found = {row["metric"]: row["value"] for row in evaluate(spark, ml.FORESTS[name], model, data).collect()}
        scores.append(("models", metric, None, found[measure]))
        release(model)
    src = prepared.load(spark, folder, *prepared.REFRESH_TABLES)
    persons = notebook_persons(src)
    revenue = prepared.customer_order_lines(src).agg(
        F.sum("price").cast("double").alias("total_revenue"), F.avg(F.col("price").cast("double")).alias("avg_order_value"),
        F.count_distinct("order_id").cast("double").alias("total_orders"))
    churn = persons.agg(F.count_if(F.col("segment") == "Churned").cast("double").alias("churned_customers"),
                        F.avg("churn_probability").alias("avg_churn_probability"))
    segments = persons.groupBy(F.col("segment").alias("metric")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    figures = [row.unpivot([], row.columns, "metric", "value").withColumn("section", F.lit(section))
               for section, row in (("revenue", revenue), ("churn", churn))]
    figures.append(segments.withColumn("section", F.lit("segments")))
    facts = reduce(DataFrame.unionByName, figures).select(
        "section", "metric", "value", F.lit(None).cast("double").alias("model_score"))
    return facts.unionByName(spark.createDataFrame(scores, facts.schema))
