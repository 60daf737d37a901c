"""CSV and database round trips, typed CSV reading, and the landing-folder watcher."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import types as T
from marketlens.sources import read_csv_table

# Review-like text made up for the test: separators, quotes, line breaks,
# surrounding blanks, Unicode and emoji, empty text and nulls.
ODD_TEXT = ['plain', 'with, comma', 'say "hi"', 'two\nlines', '  padded  ', 'ção 😀', '', None, '\\back', "it's"]


def test_typed_csv_reader_handles_quotes_and_null_tokens(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('id,text,score\n1,"a ""quoted""\nmessage",5\n2,NA,\n3,plain,4\n', encoding="utf-8")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType()),
                           T.StructField("score", T.IntegerType())])
    got = sorted(tuple(r) for r in read_csv_table(spark, str(path), schema, multiline=True).collect())
    assert got == [(1, 'a "quoted"\nmessage', 5), (2, None, None), (3, "plain", 4)]


def test_typed_csv_reader_fails_on_bad_values(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("id,score\n1,five\n", encoding="utf-8")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("score", T.IntegerType())])
    with pytest.raises(Exception):
        read_csv_table(spark, str(path), schema).collect()


def _events(rows):
    return [(i, dt.datetime(2019, 1, 1, 0, 0, i), kind, path, is_dir, 10) for i, (kind, path, is_dir) in enumerate(rows)]


def test_csv_exports_read_with_declared_types(spark, tmp_path):
    from marketlens.sources import read_csv_sources

    # Order and review rows made up for the test; the review text spans two lines.
    (tmp_path / "orders.csv").write_text(
        "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
        "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
        "o1,c1,delivered,2018-02-01 10:00:00,2018-02-01 11:00:00,,NA,2018-02-20 00:00:00\n", encoding="utf-8")
    (tmp_path / "reviews.csv").write_text(
        "review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\n"
        'r1,o1,4,,"good, ""fast""\nthanks",2018-02-25 00:00:00,2018-02-26 09:30:00\n', encoding="utf-8")
    tables = read_csv_sources(spark, str(tmp_path), {"shop_orders": "orders.csv", "order_reviews": "reviews.csv"})
    order = tables["shop_orders"].first()
    assert order.order_purchase_timestamp == dt.datetime(2018, 2, 1, 10)
    assert order.order_delivered_carrier_date is None and order.order_delivered_customer_date is None
    assert dict(tables["shop_orders"].dtypes)["order_approved_at"] == "timestamp_ntz"
    review = tables["order_reviews"].first()
    assert review.review_score == 4 and review.review_comment_title is None
    assert review.review_comment_message == 'good, "fast"\nthanks'
