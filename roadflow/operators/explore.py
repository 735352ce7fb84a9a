"""The table explorer: search, column roles, profile, histogram, chart points and cell text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from roadflow.functions.text import fixed, fixed_integer, search_text
from roadflow.functions.time import parse_event_time, seconds_text
from roadflow.operators.ordering import first_rows

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

#: A decimal number as text: optional sign, digits with an optional fraction, an
#: optional exponent, white space around.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def search(df: DataFrame, term: str) -> DataFrame:
    """Rows where the text of any column contains ``term``, ignoring case.

    The term is a literal (``%`` and ``_`` are plain characters). Each column is
    searched in its Spark string form; a null cell never matches. An empty term
    keeps every row.
    """
    if term == "":
        return df
    needle = F.lit(term.lower())
    hits = [F.coalesce(F.lower(search_text(f.name, f.dataType.typeName() in ("double", "float"))).contains(needle), F.lit(False)) for f in df.schema.fields]
    if not hits:
        return df.limit(0)
    condition = hits[0]
    for h in hits[1:]:
        condition = condition | h
    return df.where(condition)


def column_roles(df: DataFrame) -> DataFrame:
    """One row per column: its position, role (``numeric``, ``time`` or ``other``) and whether it is the default.

    Numeric and time types decide by schema. A string column is numeric when all
    its non-null values (at least one) read as a decimal number, else time when
    they all parse as ISO date-times. Every row is examined, in one aggregation
    over the table. The first numeric and the first time column are the defaults.
    """
    checks: list[Column] = []
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    for name in string_cols:
        c = F.col(name)
        reads_as_number = F.when(c.isNotNull(), c.rlike(DECIMAL_TEXT_PATTERN))
        reads_as_time = F.when(c.isNotNull(), parse_event_time(c).isNotNull())
        checks += [
            F.count(c).alias(f"{name}__n"),
            F.coalesce(F.bool_and(reads_as_number), F.lit(True)).alias(f"{name}__num"),
            F.coalesce(F.bool_and(reads_as_time), F.lit(True)).alias(f"{name}__time"),
        ]
    facts = df.agg(*checks) if checks else df.sparkSession.range(1).select()
    entries = []
    for pos, field in enumerate(df.schema.fields, start=1):
        if isinstance(field.dataType, NUMERIC_TYPES):
            role = F.lit("numeric")
        elif isinstance(field.dataType, TIME_TYPES):
            role = F.lit("time")
        elif field.name in string_cols:
            n = F.col(f"{field.name}__n")
            role = (F.when((n > 0) & F.col(f"{field.name}__num"), "numeric")
                    .when((n > 0) & F.col(f"{field.name}__time"), "time")
                    .otherwise("other"))
        else:
            role = F.lit("other")
        entries.append(F.struct(F.lit(field.name).alias("column_name"), F.lit(pos).alias("position"),
                                role.alias("role")))
    rows = facts.select(F.inline(F.array(*entries)))
    first_of_role = F.min("position").over(Window.partitionBy("role"))
    return rows.select("column_name", "position", "role",
                       ((F.col("role") != "other") & (F.col("position") == first_of_role)).alias("is_default"))


def columns_of_role(df: DataFrame, role: str) -> list[str]:
    """Names of the columns with ``role`` (``numeric`` or ``time``) in schema order; the first is the default.

    Collects the role table, one row per column.
    """
    rows = column_roles(df).where(F.col("role") == role).orderBy("position").collect()
    return [r.column_name for r in rows]


def numeric_columns(df: DataFrame) -> list[str]:
    """The measure columns, default first."""
    return columns_of_role(df, "numeric")


def time_columns(df: DataFrame) -> list[str]:
    """The time columns, default first."""
    return columns_of_role(df, "time")


def profile(df: DataFrame, column: str) -> DataFrame:
    """Summary cards: record count, data points (records x columns), mean and peak of one measure.

    For integer measures the mean is taken from the exact integer sum.
    """
    c = F.col(column)
    integral = isinstance(df.schema[column].dataType, INTEGRAL_TYPES)
    mean = (F.sum(c).cast("double") / F.count(c)) if integral else F.avg(c)
    return df.agg(F.count(F.lit(1)).alias("records"), mean.cast("double").alias("mean"),
                  F.max(c).cast("double").alias("peak")).select(
        "records", (F.col("records") * F.lit(len(df.columns))).cast("bigint").alias("data_points"), "mean", "peak")


def numeric_values(df: DataFrame, column: str) -> DataFrame:
    """The column as doubles, without nulls, NaN and values that do not read as numbers."""
    v = F.col(column).try_cast("double")
    return df.select(v.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of a measure from its minimum to its maximum, empty bins kept.

    A value's bin is ``floor((x - min) / width)``, at most ``bins - 1``, so the
    maximum falls in the last bin; when every value is equal, all are in bin 0.
    ``label`` is ``lo-hi`` with each end to one decimal. No values give no rows.
    """
    values = numeric_values(df, column)
    stats = (values.agg(F.min("x").alias("lo_all"), F.max("x").alias("hi_all"))
             .where(F.col("lo_all").isNotNull())
             .withColumn("width", (F.col("hi_all") - F.col("lo_all")) / F.lit(float(bins))))
    # ``stats`` is a single row, so broadcasting it is bounded.
    binned = values.join(F.broadcast(stats), how="inner").select(
        F.when(F.col("width") == 0, F.lit(0))
        .otherwise(F.least(F.floor((F.col("x") - F.col("lo_all")) / F.col("width")), F.lit(bins - 1)))
        .cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("frequency"))
    frame = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = (frame.join(F.broadcast(stats), how="inner")
             .withColumn("lo", F.col("lo_all") + F.col("bin") * F.col("width"))
             .withColumn("hi", F.col("lo") + F.col("width")))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lo", "hi",
                    F.concat(fixed(F.col("lo"), 1), F.lit("-"), fixed(F.col("hi"), 1)).alias("label"),
                    F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency")))


def time_series(df: DataFrame, time_col: str, value_col: str, n: int = 100,
                tie_break: tuple[Column, ...] = ()) -> DataFrame:
    """The earliest ``n`` points of a measure over time, numbered from 1 as ``point``."""
    order = [F.col(time_col).asc_nulls_last(), *tie_break]
    top = first_rows(df, order, n, name="point")
    others = [c for c in df.columns if c not in (time_col, value_col)]
    return top.select("point", time_col, *others, F.col(value_col).alias("value"))


def format_cells(df: DataFrame, digits: int = 2) -> DataFrame:
    """Every cell as display text: null as ``-``, numbers with ``digits`` decimals, times as text."""
    cells = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, INTEGRAL_TYPES):
            text = fixed_integer(c, digits)
        elif isinstance(field.dataType, NUMERIC_TYPES):
            text = fixed(c, digits)
        elif isinstance(field.dataType, TIME_TYPES):
            text = seconds_text(c)
        else:
            text = c.cast("string")
        cells.append(F.coalesce(text, F.lit("-")).alias(field.name))
    return df.select(*cells)
