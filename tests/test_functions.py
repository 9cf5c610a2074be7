from pyspark.sql import functions as F

from hazelens.functions.columns import aqi_color, display_number, display_signed_number, parse_decimal, province_of


def test_province_rule(spark):
    areas = ["a, b, Alpha ", "NoComma", "a,", "a, ", None, "x, South\t", "y, North　", "p, lower case"]
    df = spark.createDataFrame([(a,) for a in areas], "area string")
    got = [r[0] for r in df.select(province_of("area")).collect()]
    assert got == ["Alpha", None, None, "", None, "South", "North", "lower case"]


def test_colour_bands_upper_bounds_belong_to_lower_band(spark):
    values = [None, 25, 26, 50, 51, 100, 101, 200, 201, 300, 301]
    df = spark.createDataFrame([(v,) for v in values], "aqi int")
    got = [r[0] for r in df.select(aqi_color("aqi")).collect()]
    assert got == ["#d3d3d3", "#a8e05f", "#fdd74b", "#fdd74b", "#fe9b57", "#fe9b57", "#fe6a69",
                   "#fe6a69", "#a97abc", "#a97abc", "#a87383"]


def test_lenient_coordinates(spark):
    texts = [" 13.70 ", "n/a", "", "-", "NaN", "Infinity", "100", "-5.5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [13.7, None, None, None, None, None, 100.0, -5.5, None]


def test_display_text(spark):
    df = spark.createDataFrame([(0.25, 1.24), (None, None), (46.8249, -0.04)], "v double, d double")
    got = [tuple(r) for r in df.select(display_number("v"), display_signed_number("d")).collect()]
    assert got[0] == ("0.3 µg/m³", "+1.2 µg/m³")
    assert got[1] == (None, None)
    assert got[2] == ("46.8 µg/m³", "-0.0 µg/m³")
