"""Streaming jobs end with the batch result, whatever the batch split or restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskline.plans.models import RiskModels
from riskline.sources.tables import Tables
from riskline.streaming.macro import MacroStream
from riskline.streaming.prices import PriceStream, bars_stream, run_to_end, tail_risk


def _land_in_waves(df, folder, waves):
    ranked = df.withColumn("_w", F.ntile(waves).over(Window.orderBy("loaded_at")))
    for w in range(1, waves + 1):
        ranked.where(F.col("_w") == w).drop("_w").coalesce(1).write.parquet(os.path.join(folder, f"w{w:02d}"))


def test_price_stream_restart_gives_batch_result(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    landing = os.path.join(scratch, "landing")
    _land_in_waves(t.bars, landing, 4)
    store = os.path.join(scratch, "store")
    stream = PriceStream(spark, store, t.landings, t.instruments, {"var_cvar": tail_risk(t.instruments)})
    src = bars_stream(spark, os.path.join(landing, "*"), t.bars.schema, max_files_per_trigger=1)
    # First run: stop after the first micro-batch, as if the job were killed.
    q = stream.start(src, available_now=False)
    while q.lastProgress is None:
        q.awaitTermination(1)
    q.stop()
    # Restart from the checkpoint and drain the rest.
    run_to_end(stream.start(bars_stream(spark, os.path.join(landing, "*"), t.bars.schema, 1)))
    batch = RiskModels(t)
    cur_cols = batch.curated.columns[:-1]
    assert stream.curated().exceptAll(batch.curated.select(*cur_cols)).count() == 0
    assert batch.curated.select(*cur_cols).exceptAll(stream.curated()).count() == 0
    got = stream.table("var_cvar")
    assert got.exceptAll(batch.var_cvar).count() == 0 and batch.var_cvar.exceptAll(got).count() == 0


def test_macro_stream_matches_batch(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    landing = os.path.join(scratch, "landing_macro")
    _land_in_waves(t.macro_obs, landing, 3)
    stream = MacroStream(spark, os.path.join(scratch, "macro_store"), t.macro_series)
    src = spark.readStream.schema(t.macro_obs.schema).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(landing, "*"))
    run_to_end(stream.start(src))
    batch = RiskModels(t).regimes
    assert stream.regimes().exceptAll(batch).count() == 0 and batch.exceptAll(stream.regimes()).count() == 0
