"""Apply forecasters to gap-free time series."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from lanetally.models.forecasters import Forecaster, LagForecaster
from lanetally.operators.sliding import (
    WindowFunction,
    apply_to_windows,
    apply_checked,
    with_lag,
)


def with_forecasts(
    series: DataFrame, forecasters: Mapping[str, Forecaster]
) -> DataFrame:
    """Add a column of one-step-ahead forecasts per forecaster, null until the series has a full context.

    If all are lag forecasters, they run in the JVM. Otherwise they share a single pass over blocks of the series.
    """
    window_functions = {}
    only_lags = all(
        isinstance(forecaster, LagForecaster) for forecaster in forecasters.values()
    )
    for name, forecaster in forecasters.items():
        if only_lags:
            forecast = when(
                col("position") > forecaster.context_length, col(name).cast("double")
            )
            series = with_lag(series, name, "total_count", forecaster.lag).withColumn(
                name, forecast
            )
        else:
            window_functions[name] = _to_window_function(forecaster)
    if not window_functions:
        return series
    return apply_to_windows(
        series.withColumn("value", col("total_count").cast("double")), window_functions
    )


def forecast_errors(series: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Return the buckets that have a full context, with their ``forecast`` and absolute error as ``anomaly_score``."""
    forecasts = with_forecasts(series, {"forecast": forecaster}).where(
        col("forecast").isNotNull()
    )
    return forecasts.withColumn(
        "anomaly_score", F.abs(col("total_count") - col("forecast"))
    )


def forecasts_by_model(
    series: DataFrame, forecasters: Mapping[str, Forecaster]
) -> DataFrame:
    """Return forecasts in long format: one row per bucket and ``model_name`` with a non-null ``forecast``."""
    columns = {name: f"forecast_{index}" for index, name in enumerate(forecasters)}
    wide_df = with_forecasts(
        series, {columns[name]: forecaster for name, forecaster in forecasters.items()}
    )
    pairs = array(
        *(
            struct(lit(name), col(column).alias("forecast"))
            for name, column in columns.items()
        )
    )
    long_df = wide_df.select(
        *series.columns,
        inline(pairs.cast("array<struct<model_name string, forecast double>>")),
    )
    return long_df.where(col("forecast").isNotNull())


def forecast_ahead(
    buckets: DataFrame, forecaster: Forecaster, horizon: int
) -> DataFrame:
    """Forecast ``horizon`` buckets past the end of each series, feeding each forecast back into the context.

    ``buckets`` may have gaps. Series shorter than the context are excluded.
    """
    context_len = forecaster.context_length
    window = Window.partitionBy("series")
    age = col("last_slot") - col("slot")
    tails = (
        buckets.withColumns(
            {
                "first_slot": F.min("slot").over(window),
                "last_slot": F.max("slot").over(window),
            }
        )
        .where(
            (col("last_slot") - col("first_slot") + 1 >= context_len)
            & (age < max(context_len, 1))
        )
        .groupBy("series", "last_slot")
        .agg(collect_list(struct(age.alias("age"), "total_count")).alias("tail"))
    )

    def forecast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history_len = max(context_len, 1)
        for batch in batches:
            ages, totals = (
                column.to_numpy() for column in batch["tail"].flatten().flatten()
            )
            values = np.zeros((len(batch), history_len + horizon))
            values[
                batch["tail"].value_parent_indices().to_numpy(), history_len - 1 - ages
            ] = totals
            for step in range(history_len, history_len + horizon):
                values[:, step] = apply_checked(
                    forecaster.predict, values[:, step - context_len : step]
                )
            yield batch.drop_columns("tail").append_column(
                "ahead", pa.array(list(values[:, history_len:]))
            )

    forecasts = tails.mapInArrow(
        forecast_batches, tails.drop("tail").schema.toDDL() + ", ahead array<double>"
    )
    exploded = forecasts.select(
        "series", "last_slot", posexplode("ahead").alias("index", "forecast")
    )
    steps_ahead = col("index") + 1
    return exploded.select(
        "series",
        steps_ahead.alias("steps_ahead"),
        (col("last_slot") + steps_ahead).alias("slot"),
        "forecast",
    )


def _to_window_function(forecaster: Forecaster) -> WindowFunction:
    return WindowFunction(
        forecaster.context_length + 1,
        lambda windows: forecaster.predict(windows[:, :-1]),
    )
