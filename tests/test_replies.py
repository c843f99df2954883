"""Replies of the metadata service, made up for the test."""

import pytest
from pyspark.sql import functions as F

from mediahouse.functions.replies import decoded_reply

GOOD = '{"hash":"a","exif":{"b":1,"a":"x y"},"preview":"QUJD"}'


def decode(spark, body):
    return spark.createDataFrame([(body,)], "body string").select(decoded_reply(F.lit(200), F.col("body")).alias("d")).first().d


def test_preview_of_any_length(spark):
    body = '{"hash":"a","exif":null,"preview":"' + "QUJD" * 5_500_000 + '"}'
    frame = spark.createDataFrame([(body,)], "body string").select(decoded_reply(F.lit(200), F.col("body")).alias("d"))
    assert frame.select(F.length("d.preview"), "d.error").first() == (16_500_000, None)


@pytest.mark.parametrize("body", [GOOD, f" {GOOD}\n"])
def test_usable(spark, body):
    assert tuple(decode(spark, body)) == ("a", '{"b":1,"a":"x y"}', b"ABC", None)


@pytest.mark.parametrize(
    "body",
    [GOOD + " xx", GOOD + GOOD, f"{GOOD},{GOOD}", GOOD + "]", f"[{GOOD}]", GOOD[:-1], "", "null", None,
     '{"hash":"a","preview":1234}', '{"hash":"a","preview":true}', '{"hash":"a","exif":{"a":1,"a":2}}', '{"hash":"a","exif":"{}"}'],
)
def test_malformed(spark, body):
    assert tuple(decode(spark, body)) == (None, None, None, "malformed")


def test_digits_in_quotes_are_a_preview(spark):
    assert decode(spark, '{"hash":"a","preview":"1234"}').error is None
