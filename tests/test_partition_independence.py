"""Job results must not depend on how the data is partitioned."""

import pytest

from marketlens.plans import modeling, profiling, segmentation


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", [segmentation.customer_rfm, profiling.numeric_summary, modeling.train_test_split])
def test_same_result_for_any_shuffle_partitions(spark, data_root, job):
    folder = str(data_root / "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(_rows(job(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
