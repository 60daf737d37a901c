"""Recency / frequency / monetary scoring of persons and the segments built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import elapsed_days, map_values
from .stats import bucket_by_edges, quantile_edges, rank_quantile_score

PERSON = "customer_unique_id"

# Segment names and their lowest RFM score, highest first.
SEGMENT_FLOORS = (("Premium", 12), ("Regular", 9), ("Needs Attention", 6))
LOWEST_SEGMENT = "Churned"
SEGMENTS = ("Premium", "Regular", "Needs Attention", "Churned")

# One suggested action per segment.
SEGMENT_ACTIONS = {
    "Premium": "Reward loyalty: offer early access and a members-only perk",
    "Regular": "Encourage the next order with a time-limited discount",
    "Needs Attention": "Re-engage with a personalised win-back offer",
    "Churned": "Send a last-chance reactivation offer",
}

RFM_COLUMNS = ["customer_unique_id", "recency", "frequency", "monetary", "recency_score",
               "frequency_score", "monetary_score", "rfm_score", "segment", "churn_probability"]


def ts_ntz_literal(value: dt.datetime) -> Column:
    """An exact ``timestamp_ntz`` literal of a naive datetime."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def rfm_metrics(rows: DataFrame, person: str = PERSON, ts: str = "order_purchase_timestamp",
                price: str = "price") -> DataFrame:
    """Per person: latest purchase, ``frequency`` = row count, ``monetary`` = sum of price.

    Frequency counts rows, not distinct orders, so a fanned-out table counts
    each payment and review row.  Partial aggregation runs map-side, so a
    person holding a large share of rows does not overload one task.
    """
    money = rows.schema[price].dataType
    total_type = T.DecimalType(min(38, money.precision + 10), money.scale) if isinstance(money, T.DecimalType) else money
    return (rows.where(F.col(person).isNotNull())
            .groupBy(person)
            .agg(F.max(ts).alias("last_purchase"),
                 F.count("order_id").alias("frequency"),
                 F.coalesce(F.sum(price), F.lit(0).cast(total_type)).alias("monetary")))


def segment_of(score: Column) -> Column:
    """Segment name of an RFM score."""
    expr = None
    for name, floor in SEGMENT_FLOORS:
        expr = F.when(score >= floor, F.lit(name)) if expr is None else expr.when(score >= floor, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_SEGMENT))


def score_persons(metrics: DataFrame, person: str = PERSON, cut_lineage: bool = True) -> DataFrame:
    """Recency, quintile scores, segment and churn heuristic per person.

    ``recency`` is whole days from the person's latest purchase to the latest
    purchase of anyone.  Recency and monetary quintiles use exact
    interpolated edges (equal edges fail the job); frequency is scored on the
    unique rank by (frequency, person).  ``churn_probability`` is min-max
    scaled recency, a heuristic rather than a model output.

    The per-person metrics are checkpointed to the shared folder first, so
    the statistics below read a small stable table instead of re-running the
    joins behind it.
    """
    base = metrics.checkpoint(eager=True) if cut_lineage else metrics
    # One aggregate sizes all three selections below and finds the latest purchase.
    sizes = base.agg(F.count(F.lit(1)).alias("n"), F.count("last_purchase").alias("dated"),
                     F.count("monetary").alias("spent"), F.max("last_purchase").alias("latest"),
                     F.approx_count_distinct(F.to_date("last_purchase")).alias("days"),
                     F.approx_count_distinct("monetary").alias("amounts")).first()
    n, latest = int(sizes["n"]), sizes["latest"]
    if latest is None:
        recency = F.lit(None).cast("bigint")
    else:
        recency = elapsed_days("last_purchase", ts_ntz_literal(latest))
    with_recency = base.select(person, recency.alias("recency"), "frequency", "monetary")
    if latest is not None:
        # Distinct estimates only steer how each selection gathers; results stay exact.
        rec_edges = quantile_edges(with_recency, "recency", known=(int(sizes["dated"]), int(sizes["days"]) + 1))
        mon_edges = quantile_edges(with_recency, "monetary", known=(int(sizes["spent"]), int(sizes["amounts"])))
        freq_score = rank_quantile_score(with_recency, ["frequency", person], known=(n, n))
        lo, hi = rec_edges[0], rec_edges[-1]
    else:
        rec_edges = mon_edges = [0, 0]
        freq_score = F.lit(1)
        lo = hi = None
    churn = (F.lit(None).cast("double") if lo is None or lo == hi
             else (F.col("recency").cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo)))
    scored = with_recency.select(
        person, "recency", "frequency", "monetary",
        (F.lit(6) - bucket_by_edges("recency", rec_edges)).cast("int").alias("recency_score"),
        freq_score.alias("frequency_score"),
        bucket_by_edges("monetary", mon_edges).alias("monetary_score"),
        churn.alias("churn_probability"),
    )
    total = F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    return (scored.withColumn("rfm_score", total.cast("int"))
            .withColumn("segment", segment_of(F.col("rfm_score")))
            .select(*RFM_COLUMNS))


def recommend_actions(persons: DataFrame, actions=None) -> DataFrame:
    """Add ``recommendation``: the fixed action of the person's segment."""
    return persons.withColumn("recommendation", map_values("segment", actions or SEGMENT_ACTIONS))


__all__ = ["rfm_metrics", "score_persons", "recommend_actions", "segment_of", "SEGMENTS",
           "SEGMENT_ACTIONS", "RFM_COLUMNS", "ts_ntz_literal"]
