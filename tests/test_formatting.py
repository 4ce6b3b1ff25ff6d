"""Report text formats, with half-up rounding on the decimal value."""

import pytest
from pyspark.sql import functions as F

from promolens.functions.formatting import format_value


@pytest.mark.parametrize("value,kind,text", [
    (1 / 3, "pct", "33.33%"), (0.5, "pct", "50.00%"), (0.00125, "pct", "0.13%"), (1.5, "pct", "150.00%"),
    (1.5, "avg", "1.5"), (2.0, "avg", "2.0"), (0.125, "avg", "0.13"), (1.3333333, "avg", "1.33"),
    (1234.5, "money_grouped", "$1,234.50"), (1234.5, "money", "$1234.50"), (2.675, "money", "$2.68"),
    (12.0, "count", "12"), (None, "pct", ""), (None, "money", ""),
])
def test_formats(spark, value, kind, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(format_value(F.col("v"), kind)).collect()[0][0] == text
