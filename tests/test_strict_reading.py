"""Inputs that look right at first sight are refused: cut-off columns, trailing text, line breaks."""

from __future__ import annotations

import pytest

from fxlens.functions.numbers import read_number
from fxlens.functions.payloads import is_json_object
from fxlens.sources.tables import MissingInput, read_snapshots
from pyspark.sql import functions as F


@pytest.mark.parametrize("text, whole", [
    ('{"result":"success"}', True), (' {"a":1}\n', True), ('{"a":1} trailing', False), ('{"a":1} {"b":2}', False),
    ('{"a":1}] x', False), ('{"a":1}}', False), ('[1]', False), ('{"a"', False), ("", False), (None, False),
])
def test_only_a_whole_object_is_a_payload(spark, text, whole):
    """The payloads are made up for the test."""
    row = spark.createDataFrame([(text,)], "p string").select(is_json_object(F.col("p"))).first()
    assert row[0] is whole


def test_a_number_before_a_line_break_is_not_a_rate(spark):
    rows = spark.createDataFrame([("1.5",), (" 1.5 ",), ("1.5\n",)], "r string").select(read_number(F.col("r"))).collect()
    assert [r[0] for r in rows] == [1.5, 1.5, None]


def test_a_missing_column_is_an_error(spark, medium_dir, tmp_path):
    spark.read.parquet(f"{medium_dir}/rate_snapshots.parquet").drop("payload").write.parquet(f"{tmp_path}/rate_snapshots.parquet")
    with pytest.raises(MissingInput, match="payload"):
        read_snapshots(spark, str(tmp_path))
