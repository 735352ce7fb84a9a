"""The status board: latest status per sensor, history, KPIs and critical traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from roadflow.functions.json import to_json_object
from roadflow.functions.labels import is_critical, status_label
from roadflow.functions.text import fixed
from roadflow.functions.time import period
from roadflow.operators.ordering import number_rows


def _sensor_order():
    return [F.col("sensor_id").asc_nulls_last()]


def latest_per_sensor(rows: DataFrame, order: tuple[str, ...] = ("window_start", "batch_id")) -> DataFrame:
    """The last row of each non-null sensor by ``order``.

    On a window log ordered by ``(window_start, batch_id)`` this is the newest
    revision of the sensor's latest window, i.e. its latest *current* window, so
    the log need not be resolved first. Each map task keeps one row per sensor
    before the shuffle, so a sensor holding most of the rows costs no more than
    any other.
    """
    order = [c for c in order if c in rows.columns]
    last_first = Window.partitionBy("sensor_id").orderBy(*[F.col(c).desc() for c in order])
    return (rows.where(F.col("sensor_id").isNotNull())
            .withColumn("_rank", F.row_number().over(last_first))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def latest_status(rows: DataFrame, rounded: bool = False) -> DataFrame:
    """Status card per sensor: latest window, vehicles, speed to one decimal and status.

    ``rounded=False`` labels the raw speed (the table's rule); ``rounded=True`` labels
    the speed after rounding to one decimal, as the cards show it (9.96 is then
    ``Congested``).
    """
    speed_text = fixed(F.col("avg_speed"), 1)
    labelled = speed_text.try_cast("double") if rounded else F.col("avg_speed")
    return latest_per_sensor(rows).select(
        "sensor_id", "window_start", "total_vehicles",
        speed_text.alias("speed_text"), status_label(labelled).alias("status"))


def status_history(windows: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Every window, oldest first, numbered, with speed text, status and period label.

    ``sizes`` optionally gives the number of windows per ``window_start`` (see
    :func:`windows_per_start`).
    """
    numbered = number_rows(windows, "window_start", _sensor_order(), name="row_no", sizes=sizes)
    return numbered.select(
        "row_no", "window_start", "window_end", "sensor_id", "total_vehicles",
        fixed(F.col("avg_speed"), 1).alias("speed_text"),
        status_label(F.col("avg_speed")).alias("status"),
        period(F.col("window_start"), F.col("window_end")).alias("period"))


def windows_per_start(log: DataFrame) -> DataFrame:
    """Current windows per ``window_start`` of a window log: its distinct sensors, null included.

    Each (sensor, start) is one current window, so two hash aggregations count
    them without resolving revisions.
    """
    return (log.select("window_start", "sensor_id").distinct()
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("_n")))


def board_kpis(rows: DataFrame, order: tuple[str, ...] = ("window_start", "batch_id")) -> DataFrame:
    """One row of headline figures.

    ``window_rows`` counts rows (the null sensor's included), ``active_sensors`` the
    distinct non-null sensors, ``critical_rows`` rows below 10 km/h, ``has_alert``
    whether there is any, and ``critical_now`` the sensors whose last row is
    critical. Rows and per-sensor latest rows are tagged and counted in a single
    aggregation.
    """
    latest = latest_per_sensor(rows, order)
    tagged = (rows.select(F.lit(False).alias("_latest"), "avg_speed")
              .unionByName(latest.select(F.lit(True).alias("_latest"), "avg_speed")))
    critical = is_critical(F.col("avg_speed"))
    return (tagged.agg(
        F.count_if(~F.col("_latest")).cast("bigint").alias("window_rows"),
        F.count_if(F.col("_latest")).cast("bigint").alias("active_sensors"),
        F.count_if(~F.col("_latest") & critical).cast("bigint").alias("critical_rows"),
        F.count_if(F.col("_latest") & critical).cast("bigint").alias("critical_now"))
        .select("window_rows", "active_sensors", "critical_rows",
                (F.col("critical_rows") > 0).alias("has_alert"), "critical_now"))


def critical_windows(windows: DataFrame) -> DataFrame:
    """Every window slower than 10 km/h with its sensor, start and speed to one decimal."""
    return (windows.where(is_critical(F.col("avg_speed")))
            .select("sensor_id", "window_start", fixed(F.col("avg_speed"), 1).alias("speed_text")))


def sensor_first_seen(rows: DataFrame) -> DataFrame:
    """Distinct non-null sensors with the start of the first window each appears in."""
    return (rows.where(F.col("sensor_id").isNotNull())
            .groupBy("sensor_id").agg(F.min("window_start").alias("first_seen")))


def sensor_names(rows: DataFrame) -> DataFrame:
    """One row: every sensor name in order of first appearance (then by id), joined by ``', '``.

    The list has one entry per distinct sensor; sensors are reduced to their first
    window before the single final step.
    """
    first = sensor_first_seen(rows)
    return first.agg(F.coalesce(
        F.expr("listagg(sensor_id, ', ') WITHIN GROUP (ORDER BY first_seen, sensor_id)"),
        F.lit("")).alias("names"))


def critical_details(windows: DataFrame, chunk: str = "1 day") -> DataFrame:
    """One row: every critical window as ``NAME (S km/h)`` joined by ``', '``, in time order.

    With no critical window the text is ``No critical traffic``. The entries are
    joined per time chunk in parallel; only the chunk texts meet in the final step.
    """
    entries = (windows.where(is_critical(F.col("avg_speed")))
               .select("window_start", "sensor_id",
                       F.concat(F.coalesce(F.col("sensor_id"), F.lit("null")), F.lit(" ("),
                                fixed(F.col("avg_speed"), 1), F.lit(" km/h)")).alias("_entry"),
                       F.window("window_start", chunk).start.alias("_chunk")))
    chunks = entries.groupBy("_chunk").agg(F.expr(
        "listagg(_entry, ', ') WITHIN GROUP (ORDER BY window_start, sensor_id NULLS LAST)").alias("_text"))
    return chunks.agg(F.coalesce(
        F.expr("listagg(_text, ', ') WITHIN GROUP (ORDER BY _chunk)"),
        F.lit("No critical traffic")).alias("details"))


def critical_details_per_day(windows: DataFrame) -> DataFrame:
    """One row per UTC day with a window: its critical windows as ``NAME (S km/h)``, or ``No critical traffic``.

    The same entries as :func:`critical_details`, in texts that do not grow with the history.
    """
    entry = F.when(is_critical(F.col("avg_speed")), F.concat(
        F.coalesce(F.col("sensor_id"), F.lit("null")), F.lit(" ("), fixed(F.col("avg_speed"), 1), F.lit(" km/h)")))
    return (windows.select(F.to_date("window_start").alias("day"), "window_start", "sensor_id", entry.alias("_entry"))
            .groupBy("day").agg(F.coalesce(
                F.expr("listagg(_entry, ', ') WITHIN GROUP (ORDER BY window_start, sensor_id NULLS LAST)"),
                F.lit("No critical traffic")).alias("details")))


def congestion_episodes(windows: DataFrame) -> DataFrame:
    """Unbroken runs of critical windows per sensor, with start, end, vehicles and lowest speed.

    Critical windows that follow each other every five minutes have the same distance
    from their row number, which names the run. Windows without a sensor are left out.
    """
    critical = windows.where(F.col("sensor_id").isNotNull() & is_critical(F.col("avg_speed")))
    place = F.row_number().over(Window.partitionBy("sensor_id").orderBy("window_start"))
    return (critical.withColumn("_run", F.unix_seconds("window_start") - 300 * place)
            .groupBy("sensor_id", "_run").agg(
                F.min("window_start").alias("episode_start"),
                (F.max("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("episode_end"),
                F.count("*").alias("windows"),
                F.sum(F.coalesce("total_vehicles", F.lit(0))).alias("total_vehicles"),
                F.min("avg_speed").alias("lowest_speed"))
            .drop("_run"))


def sensor_gaps(windows: DataFrame, minutes: int = 10) -> DataFrame:
    """Runs of missing 5-minute windows that last longer than ``minutes``, per sensor.

    A sensor is followed from its first window to the latest of the whole table; a window
    with few or no vehicles is a quiet road, not a gap. ``silent_now`` marks a run that
    reaches the latest window. Rows without a sensor only count for the latest window.
    """
    slot = F.floor(F.unix_seconds("window_start") / 300)
    latest = windows.agg(F.max(slot).alias("latest"))
    following = F.lead("slot").over(Window.partitionBy("sensor_id").orderBy("slot"))
    seen = windows.where(F.col("sensor_id").isNotNull() & F.col("window_start").isNotNull()).select("sensor_id", slot.alias("slot")).distinct()
    return (seen.withColumn("following", following)
            .crossJoin(F.broadcast(latest))  # one row
            .withColumn("end", F.coalesce("following", F.col("latest") + 1))
            .withColumn("missing_windows", F.col("end") - F.col("slot") - 1)
            .where(F.col("missing_windows") * 5 > minutes)
            .select("sensor_id", F.timestamp_seconds((F.col("slot") + 1) * 300).alias("gap_start"),
                    F.timestamp_seconds(F.col("end") * 300).alias("gap_end"),
                    "missing_windows", F.col("following").isNull().alias("silent_now")))


def export_records(rows: DataFrame) -> DataFrame:
    """Each row as one JSON object in ``record``.

    Times are ISO-8601 UTC instants to the microsecond; NaN and infinite doubles
    are bare ``NaN``/``Infinity`` tokens; null fields are left out.
    """
    doubles = tuple(f.name for f in rows.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType)))
    return rows.select(to_json_object([F.col(c) for c in rows.columns], "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                      numbers=doubles).alias("record"))
