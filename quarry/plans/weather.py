"""Station observations: validation and temperature extremes in Fahrenheit.

Reads ``weather_obs``.  Temperatures are tenths of a degree Celsius and are
used as stored; only rows whose ``measure_type`` is exactly the wanted code
count (case and spaces matter).  The conversion to Fahrenheit is increasing,
so extremes are taken on the raw value and converted once per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import fahrenheit_2dp, tenths_celsius_to_fahrenheit
from quarry.sources.tables import read_table
from quarry.storage import run_folder, write_table

OBS_COLUMNS = ["station_id", "obs_date", "measure_type", "temperature", "m_flag", "q_flag", "s_flag", "obs_time"]
# The measure codes an observation may carry.
MEASURE_TYPES = ["TMAX", "TMIN", "TAVG", "PRCP", "SNOW"]
# Codes whose values are temperatures.
TEMPERATURE_TYPES = ["TMIN", "TMAX", "TAVG"]


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs").select(*OBS_COLUMNS)


def observation_problem() -> F.Column:
    """The first reason a row is unusable, or null when it is usable."""
    return (
        F.when(
            F.col("obs_date").isNull() | F.col("temperature").isNull() | F.col("measure_type").isNull(),
            F.lit("null field"),
        )
        .when(~F.col("measure_type").isin(MEASURE_TYPES), F.lit("unknown measure type"))
        .when(F.col("q_flag").isNotNull(), F.lit("failed quality check"))
    )


def load_weather_obs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write usable observations and quarantine the others with their first problem.

    Usable rows go to ``<out_dir>/observations`` unchanged, the others to
    ``<out_dir>/quarantine`` with ``reason``.  Returns the usable table.
    """
    out_dir = out_dir or run_folder(spark, "tables", "weather_obs")
    checked = observations(spark, data_dir).withColumn("reason", observation_problem())
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/observations")
    write_table(checked.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/observations").select(*OBS_COLUMNS)


LOAD_WEATHER_OBS_SQL = """
SELECT * FROM weather_obs
WHERE obs_date IS NOT NULL AND temperature IS NOT NULL
  AND measure_type IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW') AND q_flag IS NULL
"""


def readings_of(df: DataFrame, measure: str) -> DataFrame:
    """Rows of exactly ``measure`` with a temperature."""
    return df.where((F.col("measure_type") == measure) & F.col("temperature").isNotNull())


def station_extreme(df: DataFrame, measure: str, lowest: bool, name: str, convert_first: bool = False) -> DataFrame:
    """Lowest or highest ``measure`` reading per station, in Fahrenheit.

    The conversion is increasing, so converting each reading before the
    extreme (``convert_first``) gives the same value as converting the
    extreme once; the default converts once per station.
    """
    agg = F.min if lowest else F.max
    rows = readings_of(df, measure)
    if convert_first:
        converted = rows.select("station_id", fahrenheit_2dp(F.col("temperature")).alias("__f"))
        return converted.groupBy("station_id").agg(agg("__f").alias(name))
    return rows.groupBy("station_id").agg(fahrenheit_2dp(agg("temperature")).alias(name))


def station_min_temperature(spark: SparkSession, data_dir: str, convert_first: bool = False) -> DataFrame:
    """Lowest TMIN per station in Fahrenheit, coldest first."""
    t = station_extreme(observations(spark, data_dir), "TMIN", True, "min_temp_f", convert_first)
    return t.orderBy("min_temp_f", "station_id")


def station_max_temperature(spark: SparkSession, data_dir: str, convert_first: bool = False) -> DataFrame:
    """Highest TMAX per station in Fahrenheit, by station."""
    t = station_extreme(observations(spark, data_dir), "TMAX", False, "max_temp_f", convert_first)
    return t.orderBy("station_id")


def station_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest TMIN, hottest TMAX and their spread per station, in one pass."""
    obs = observations(spark, data_dir).where(
        F.col("measure_type").isin("TMIN", "TMAX") & F.col("temperature").isNotNull()
    )
    t = F.col("temperature")
    ext = obs.groupBy("station_id").agg(
        F.min(F.when(F.col("measure_type") == "TMIN", t)).alias("lo"),
        F.max(F.when(F.col("measure_type") == "TMAX", t)).alias("hi"),
    )
    return ext.select(
        "station_id",
        fahrenheit_2dp(F.col("lo")).alias("min_temp_f"),
        fahrenheit_2dp(F.col("hi")).alias("max_temp_f"),
    ).withColumn("spread_f", F.col("max_temp_f") - F.col("min_temp_f"))


def readings_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every TMIN, TMAX and TAVG reading in Fahrenheit."""
    obs = observations(spark, data_dir).where(F.col("measure_type").isin(TEMPERATURE_TYPES))
    return obs.select("station_id", "obs_date", "measure_type", fahrenheit_2dp(F.col("temperature")).alias("temp_f"))


def station_temperature_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median TMIN and TMAX per station (rank error at most n / accuracy).

    ``percentile_approx`` keeps mergeable quantile summaries, so a station
    holding most rows is summarised per partition before the shuffle.
    """
    obs = observations(spark, data_dir).where(
        F.col("measure_type").isin("TMIN", "TMAX") & F.col("temperature").isNotNull()
    )
    return obs.groupBy("station_id", "measure_type").agg(
        F.percentile_approx(F.col("temperature").cast("double"), 0.5, accuracy).alias("median_temperature")
    )


_F = "round(CAST({} AS DOUBLE) * 0.1 * 1.8 + 32, 2)"
STATION_MIN_TEMPERATURE_SQL = (
    f"SELECT station_id, {_F.format('min(temperature)')} AS min_temp_f FROM weather_obs "
    "WHERE measure_type = 'TMIN' AND temperature IS NOT NULL GROUP BY station_id ORDER BY min_temp_f, station_id"
)
STATION_MAX_TEMPERATURE_SQL = (
    f"SELECT station_id, {_F.format('max(temperature)')} AS max_temp_f FROM weather_obs "
    "WHERE measure_type = 'TMAX' AND temperature IS NOT NULL GROUP BY station_id ORDER BY station_id"
)
STATION_TEMPERATURE_RANGE_SQL = f"""
SELECT station_id, lo_f AS min_temp_f, hi_f AS max_temp_f, hi_f - lo_f AS spread_f FROM (
  SELECT station_id,
         {_F.format("min(CASE WHEN measure_type = 'TMIN' THEN temperature END)")} AS lo_f,
         {_F.format("max(CASE WHEN measure_type = 'TMAX' THEN temperature END)")} AS hi_f
  FROM weather_obs WHERE measure_type IN ('TMIN', 'TMAX') AND temperature IS NOT NULL
  GROUP BY station_id)
"""
READINGS_FAHRENHEIT_SQL = (
    f"SELECT station_id, obs_date, measure_type, {_F.format('temperature')} AS temp_f FROM weather_obs "
    "WHERE measure_type IN ('TMIN', 'TMAX', 'TAVG')"
)


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month (yyyymm): mean daily low and high in Fahrenheit, and precipitation in mm.

    A day has one value per measure: its lowest TMIN, highest TMAX and greatest
    PRCP among the usable observations.  Days without a value don't count.
    """
    usable = observations(spark, data_dir).where(observation_problem().isNull())
    value = F.col("temperature").cast("double")

    def of(measure: str) -> F.Column:
        return F.when(F.col("measure_type") == measure, value)

    days = (
        usable.where(F.col("measure_type").isin("TMIN", "TMAX", "PRCP"))
        .groupBy("station_id", "obs_date")
        .agg(F.min(of("TMIN")).alias("low"), F.max(of("TMAX")).alias("high"), F.max(of("PRCP")).alias("rain"))
    )
    month = F.floor(F.col("obs_date") / 100).cast("int")
    return days.groupBy("station_id", month.alias("month")).agg(
        (F.avg("low") * 0.1 * 1.8 + 32).alias("low_f"),
        (F.avg("high") * 0.1 * 1.8 + 32).alias("high_f"),
        (F.sum("rain") * 0.1).alias("precipitation_mm"),
    )


STATION_MONTHLY_CLIMATE_SQL = (
    "WITH days AS (SELECT station_id, obs_date // 100 AS month, min(temperature) FILTER (measure_type = 'TMIN') AS low, "
    "max(temperature) FILTER (measure_type = 'TMAX') AS high, max(temperature) FILTER (measure_type = 'PRCP') AS rain FROM ("
    + LOAD_WEATHER_OBS_SQL
    + """) WHERE measure_type IN ('TMIN', 'TMAX', 'PRCP') GROUP BY station_id, obs_date)
SELECT station_id, CAST(month AS INTEGER) AS month, avg(CAST(low AS DOUBLE)) * 0.1 * 1.8 + 32 AS low_f,
       avg(CAST(high AS DOUBLE)) * 0.1 * 1.8 + 32 AS high_f, sum(CAST(rain AS DOUBLE)) * 0.1 AS precipitation_mm
FROM days GROUP BY station_id, month
"""
)


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive days below 0 degrees Celsius at a station, with its lowest temperature in Fahrenheit.

    A day counts with its lowest usable TMIN; a day without one ends a spell, and
    so does a date that isn't in the calendar.  A station has one row a day by
    then, so even the busiest one is small.
    """
    usable = observations(spark, data_dir).where(observation_problem().isNull() & (F.col("measure_type") == "TMIN"))
    day = F.try_to_date(F.col("obs_date").cast("string"), "yyyyMMdd")
    frost = (
        usable.groupBy("station_id", day.alias("day")).agg(F.min("temperature").alias("low"))
        .where(F.col("day").isNotNull() & (F.col("low") < 0))
    )
    # Consecutive days have the same distance to their place in the order.
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (
        frost.withColumn("spell", F.date_sub("day", place))
        .groupBy("station_id", "spell")
        .agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"),
            tenths_celsius_to_fahrenheit(F.min("low")).alias("lowest_f"),
        )
        .drop("spell")
    )


FROST_SPELLS_SQL = (
    "WITH days AS (SELECT station_id, CAST(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS day, min(temperature) AS low FROM ("
    + LOAD_WEATHER_OBS_SQL
    + """) WHERE measure_type = 'TMIN' GROUP BY station_id, day),
frost AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS spell
          FROM days WHERE day IS NOT NULL AND low < 0)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       CAST(min(low) AS DOUBLE) * 0.1 * 1.8 + 32 AS lowest_f
FROM frost GROUP BY station_id, spell
"""
)
