"""Reading text dates."""

from pyspark.sql import functions as F

from riskline.functions.dates import parse_iso_date


def test_dates_are_read_as_by_their_format(spark, capsys):
    texts = ["2024-01-02", "2024-02-29 00:00:00", "2023-02-29", "2024-1-2", "2024-01", "2024", " 2024-01-02", "2024-01-02x",
             "0000-01-01", "0001-01-01", "9999-12-31", "+2024-01-02", "2024-12-1 ", "2024-12-1T", "2024-1-02 ", " 2024-1-02", "12024-1-02", "2024-01-02", "2024/01/02", "2024-13-01", "today", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    read = df.select("text", parse_iso_date("text").cast("string").alias("date"),
                     F.try_to_date(F.substring("text", 1, 10), "yyyy-MM-dd").cast("string").alias("by_format"))
    for row in read.collect():
        assert row.date == row.by_format, row.text
    df.select(parse_iso_date("text")).explain()
    assert "gettimestamp" not in capsys.readouterr().out  # formats are slow
