"""Feed folders: macro files, and files that come between two runs."""

import datetime as dt
import os

from riskline.operators.hedges import rolling_hedges

DAY = dt.date(2024, 1, 2)


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write(text)


def test_hedges_of_listed_pairs_only(spark):
    rows = [(DAY + dt.timedelta(i), t, r) for t, returns in {
        "AAA": [0.02, 0.04, -0.02], "FUND": [0.01, 0.02, -0.01], "FLAT": [0.01, 0.01, 0.01]}.items() for i, r in enumerate(returns)]
    returns = spark.createDataFrame(rows, "date date, ticker string, log_return double")
    pairs = spark.createDataFrame([("AAA", "FUND"), ("AAA", "FUND"), ("FLAT", "FUND"), ("AAA", "NONE")], "ticker string, fund string")
    found = [(r.date, r.ticker, r.fund, round(r.correlation_63d, 9), round(r.hedge_ratio, 9))
             for r in rolling_hedges(returns, returns, pairs).orderBy("date").collect()]
    assert found == [(DAY + dt.timedelta(i), "AAA", "FUND", 1.0, 2.0) for i in (1, 2)]
