"""Reports over windows: hourly volume, peak hour, summaries and congestion."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadflow.functions.labels import congestion_level, is_critical
from roadflow.functions.time import day_of, hour_of_day


def _known_sensors(df: DataFrame) -> DataFrame:
    return df.where(F.col("sensor_id").isNotNull())


def _volume(value_col: str) -> Column:
    return F.coalesce(F.sum(value_col), F.lit(0)).cast("bigint")


def hourly_volume(df: DataFrame, time_col: str = "window_start", value_col: str = "total_vehicles") -> DataFrame:
    """Vehicles per sensor and hour of day, all days pooled.

    Works on windows (``window_start``/``total_vehicles``) and on readings
    (``timestamp``/``vehicle_count``): 5-minute windows nest inside hours, so both
    give the same totals. Null sensors are dropped and null counts count as 0.
    """
    return (_known_sensors(df)
            .groupBy("sensor_id", hour_of_day(time_col).alias("hour"))
            .agg(_volume(value_col).alias("total_vehicles")))


def peak_hour(hourly: DataFrame, by: tuple[str, ...] = ("sensor_id",)) -> DataFrame:
    """The busiest hour per group of ``by``; the earliest hour wins a tie."""
    busiest_first = Window.partitionBy(*by).orderBy(F.col("total_vehicles").desc(), F.col("hour").asc())
    return (hourly.withColumn("_rank", F.row_number().over(busiest_first))
            .where(F.col("_rank") == 1)
            .select(*by, "hour", "total_vehicles"))


def daily_peak_hours(windows: DataFrame) -> DataFrame:
    """Busiest hour of each sensor on each UTC calendar day."""
    hourly = (_known_sensors(windows)
              .groupBy("sensor_id", day_of("window_start").alias("report_day"),
                       hour_of_day("window_start").alias("hour"))
              .agg(_volume("total_vehicles").alias("total_vehicles")))
    return peak_hour(hourly, by=("sensor_id", "report_day"))


def _summary_measures() -> list[Column]:
    return [
        _volume("total_vehicles").alias("total_vehicles"),
        F.avg("avg_speed").alias("avg_speed"),
        F.count_if(is_critical(F.col("avg_speed"))).cast("bigint").alias("critical_count"),
    ]


def sensor_summary(windows: DataFrame, report_date: _dt.date | None = None) -> DataFrame:
    """Per sensor: vehicle total, mean of window speeds, number of critical windows.

    The speed is an unweighted mean of window means. ``report_date`` stamps every
    row; by default it is the UTC date of the run.
    """
    stamp = F.lit(report_date) if report_date is not None else F.current_date()
    return (_known_sensors(windows).groupBy("sensor_id").agg(*_summary_measures())
            .withColumn("report_date", stamp.cast("date")))


def sensor_daily_summary(windows: DataFrame) -> DataFrame:
    """Per sensor and UTC day: windows, vehicles, mean window speed, critical windows."""
    return (_known_sensors(windows)
            .groupBy("sensor_id", day_of("window_start").alias("report_day"))
            .agg(F.count(F.lit(1)).alias("windows"), *_summary_measures())
            .select("sensor_id", "report_day", "windows", "total_vehicles", "avg_speed", "critical_count"))


def congestion_levels(windows: DataFrame) -> DataFrame:
    """Label each window with the summary report's congestion level."""
    return windows.select("sensor_id", "window_start", "avg_speed",
                          congestion_level(F.col("avg_speed")).alias("congestion_level"))


def congestion_by_hour(windows: DataFrame) -> DataFrame:
    """How many windows of each sensor fall in each congestion level, per hour of day."""
    return (_known_sensors(windows)
            .groupBy("sensor_id", hour_of_day("window_start").alias("hour"),
                     congestion_level(F.col("avg_speed")).alias("congestion_level"))
            .agg(F.count(F.lit(1)).alias("windows")))


def by_sensor(report: DataFrame) -> DataFrame:
    """A report in sensor order (then hour, where present), as reports are written."""
    keys = [c for c in ("sensor_id", "report_day", "hour") if c in report.columns]
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in keys])


def report_head(report: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a report in sensor order."""
    return by_sensor(report).limit(n)


def concat(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name: duplicates kept, columns missing from a frame filled with null."""
    if not frames:
        raise ValueError("concat needs at least one DataFrame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
