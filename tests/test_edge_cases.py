"""Series too short or too flat for a result."""

import datetime

from panelcast.operators.diagnostics import partial_autocorrelation
from panelcast.operators.panel import pivot_wide, unpivot_long
from panelcast.operators.trend import polynomial_forecast

DAY = datetime.date(2017, 1, 1)


def series(spark, values):
    rows = [(DAY + datetime.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, sales double")


def test_a_curve_through_every_point_forecasts_nothing(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8]
    rows = polynomial_forecast(series(spark, values), "date", "sales", 11, 5, min_points=13).orderBy("date").collect()
    assert [r.value for r in rows] == values + [None] * 5


def test_constant_series_has_no_partial_autocorrelation(spark):
    rows = partial_autocorrelation(series(spark, [0.1] * 30), [], "date", "sales", 3).collect()
    assert [r.pacf for r in rows] == [None] * 3


def test_wide_layout_tells_apart_names_that_differ_in_case(spark):
    rows = [("Dairy", "2017-01-01", 1.0), ("DAIRY", "2017-01-01", 2.0), ("a|b`c", "2017-01-02", None), ("DAIRY", "2017-01-03", 4.0)]
    panel = spark.createDataFrame(rows, "family string, date string, sales double")
    names = ["DAIRY", "Dairy", "a|b`c"]
    back = unpivot_long(pivot_wide(panel, "family", "date", ["sales"], names), "family", "date", ["sales"], names)
    assert sorted(map(tuple, back.collect())) == sorted(r for r in rows if r[2] is not None)
