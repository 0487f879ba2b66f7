"""Publishing the models under names that users can query."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskline.operators.macro import MACRO_REGIMES_COLUMNS, STG_MACRO_COLUMNS
from riskline.operators.prices import DAILY_RETURNS_COLUMNS, STG_PRICES_COLUMNS
from riskline.operators.rolling import ROLLING_STATS_COLUMNS
from riskline.plans.models import RiskModels
from riskline.sources.tables import publish_table


def publish_models(lazy: RiskModels, stored: RiskModels, warehouse: str) -> DataFrame:
    """Publish staging and intermediate models as views and marts as tables; count the rows behind each name.

    Views belong to the session and are computed from the raw tables whenever
    they are read; ``REFRESH TABLE <view>`` picks up files that came since. Marts keep
    their rows until they are published again, and are replaced in full. ``lazy``
    gives the views, and ``stored``, whose shared parts are computed already, the marts. The rows of a
    view are counted in the same model of ``stored``, which spares computing it once more from the raw tables.
    """
    spark = lazy.spark
    views = {
        "stg_prices": lazy.staged.select(*STG_PRICES_COLUMNS),
        "stg_macro": lazy.stg_macro.select(*STG_MACRO_COLUMNS),
        "int_daily_returns": lazy.returns.select(*DAILY_RETURNS_COLUMNS),
        "int_rolling_stats": lazy.rolling.select(*ROLLING_STATS_COLUMNS),
        "int_macro_regimes": lazy.regimes.select(*MACRO_REGIMES_COLUMNS),
    }
    for name, model in views.items():
        model.createOrReplaceTempView(name)
    marts = stored.marts()
    for name, mart in marts.items():
        publish_table(mart, name, warehouse)
    counted = {"stg_prices": stored.staged, "stg_macro": stored.stg_macro, "int_daily_returns": stored.returns,
               "int_rolling_stats": stored.rolling, "int_macro_regimes": stored.regimes}
    return spark.createDataFrame(
        [(name, "view", counted[name].count()) for name in views] + [(name, "table", spark.table(name).count()) for name in marts],
        "model string, kind string, rows bigint")
