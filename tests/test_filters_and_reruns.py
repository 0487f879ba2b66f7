"""Early filters, reruns and exact files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from riskline import jobs
from riskline.operators.correlation import period_correlation
from riskline.operators.curate import CURATED_COLUMNS
from riskline.plans.incremental import extend_var_cvar
from riskline.plans.models import RiskModels
from riskline.sources.tables import Tables
from riskline.streaming.prices import PriceStream


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_date_filter_stands_below_curation(spark, data_root):
    plan = jobs.select_universe(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    aggregate = plan.index("Aggregate")
    assert "2020-01-01" in plan[aggregate:] and "2020-01-01" not in plan[:aggregate]


def test_second_incremental_run_adds_nothing(spark, data_root, scratch):
    m = RiskModels(Tables(spark, os.path.join(data_root, "sf0.001")))
    cutoff = m.returns.agg(F.date_sub(F.max("date"), 30)).first()[0]
    mart = f"{scratch}/mart"
    m.var_cvar.where(F.col("date") <= F.lit(cutoff)).write.parquet(mart)
    first = extend_var_cvar(m.returns, mart, cutoff).count()
    assert first > 0 and extend_var_cvar(m.returns, mart, cutoff).count() == first


def test_period_that_ends_before_it_starts_counts_nothing(spark):
    corr = spark.createDataFrame([(dt.date(2024, 1, d), "A", "B", 0.5) for d in range(1, 9)],
                                 "date date, etf_1 string, etf_2 string, correlation_63d double")
    episodes = spark.createDataFrame([("back", dt.date(2024, 1, 6), dt.date(2024, 1, 3)),
                                      ("week", dt.date(2024, 1, 2), dt.date(2024, 1, 4))],
                                     "episode string, start_date date, end_date date")
    assert {r.episode: r.n for r in period_correlation(corr, episodes).collect()} == {"back": 0, "week": 3}


def test_stream_takes_empty_batches_and_forgets_vanished_rows(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    gone = {"tail": lambda curated: curated.where("close > 0").select("ticker", "date", "close")}
    stream = PriceStream(spark, scratch, t.landings, t.instruments, gone)
    name = t.landings.where("kind = 'prices' AND status = 'loaded'").first().file_name
    bars = t.bars.where(F.col("source_file") == name).orderBy("date").limit(5).withColumn("close", F.lit(3.0))
    stream.process(bars, 0)
    assert stream.table("tail").count() == stream.curated().count() > 0
    stream.process(bars.limit(0), 1)
    later = bars.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY")).withColumn("close", F.lit(-1.0))
    stream.process(later, 2)
    assert stream.table("tail").count() == 0
    assert stream.curated().columns == list(CURATED_COLUMNS)
