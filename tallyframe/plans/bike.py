"""Daily bike rentals per station: a first-look profile and the two cleaned series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import strip_unicode
from tallyframe.operators import profile
from tallyframe.session import read_table

# Temperatures at or above this are sensor errors (the sensor reports 250 on failure).
MAX_PLAUSIBLE_TEMP = 60


def first_look(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.first_look(read_table(spark, tables_dir, "bike_days"))


def rental_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with rentals, tagged 'temperature' when the temperature is plausible and
    'rain' on rainy days; a row may be in both series."""
    bikes = read_table(spark, tables_dir, "bike_days").where(F.col("rentals").isNotNull())
    cols = ["station_area", "obs_date", "rentals", "avg_temp", "rainfall"]
    # Each row carries the tags of the series it belongs to; one scan feeds both series.
    tags = F.filter(
        F.array(
            F.when(F.col("avg_temp") < MAX_PLAUSIBLE_TEMP, F.lit("temperature")),
            F.when(F.col("rainfall") > 0, F.lit("rain")),
        ),
        lambda t: t.isNotNull(),
    )
    return bikes.select(F.explode(tags).alias("series"), *cols)


def weather_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of rentals on temperature and rain for each station.

    The two effects solve the normal equations, whose terms are covariances: one aggregate with
    a row for each station. They are NULL where the days don't determine them.
    """
    bikes = read_table(spark, tables_dir, "bike_days").withColumn("station_area", strip_unicode("station_area"))
    days = bikes.dropDuplicates().where((F.col("avg_temp") < MAX_PLAUSIBLE_TEMP) & F.col("rentals").isNotNull())
    y, t, r = (F.col(c).cast("double") for c in ("rentals", "avg_temp", "rainfall"))
    fits = days.groupBy("station_area").agg(
        F.count("*").alias("n_days"),
        *[F.avg(c).alias(f"{name}_mean") for name, c in (("y", y), ("t", t), ("r", r))],
        *[F.covar_pop(a, b).alias(name) for name, a, b in (("yy", y, y), ("tt", t, t), ("rr", r, r), ("tr", t, r), ("ty", t, y), ("ry", r, y))],
        (F.min(y) < F.max(y)).alias("varies"),
    )
    # Rounding leaves a tiny determinant where one is a linear function of the other.
    determinant = F.expr("tt * rr - tr * tr")
    solvable = (F.col("n_days") >= 3) & (determinant > F.expr("tt * rr") * 1e-10)
    fits = fits.withColumns(
        {
            "temp_effect": F.when(solvable, F.try_divide(F.expr("ty * rr - ry * tr"), determinant)),
            "rain_effect": F.when(solvable, F.try_divide(F.expr("ry * tt - ty * tr"), determinant)),
        }
    )
    explained = F.try_divide(F.expr("temp_effect * ty + rain_effect * ry"), F.col("yy"))
    return fits.select(
        "station_area",
        "n_days",
        F.expr("y_mean - temp_effect * t_mean - rain_effect * r_mean").alias("intercept"),
        "temp_effect",
        "rain_effect",
        F.when(F.col("varies"), explained).alias("r2"),
    )


# Reference SQL (DuckDB dialect) for testing the Spark plan.
RENTAL_TREND_SQL = """
SELECT 'temperature' AS series, station_area, obs_date, rentals, avg_temp, rainfall FROM bike_days
WHERE rentals IS NOT NULL AND avg_temp < 60
UNION ALL
SELECT 'rain', station_area, obs_date, rentals, avg_temp, rainfall FROM bike_days
WHERE rentals IS NOT NULL AND rainfall > 0
"""

FIRST_LOOK_SQL = """
WITH d AS (SELECT (SELECT count(*) FROM bike_days) AS n_rows,
                  (SELECT count(*) FROM bike_days) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bike_days)) AS n_dup)
SELECT 'station_area' AS column_name, 'string' AS data_type, count(station_area) AS n_non_null,
       count(*) - count(station_area) AS n_missing, count(DISTINCT station_area) AS n_distinct,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean,
       any_value(d.n_rows) AS n_rows, any_value(d.n_dup) AS n_duplicate_rows FROM bike_days, d
UNION ALL
SELECT 'obs_date', 'date', count(obs_date), count(*) - count(obs_date), count(DISTINCT obs_date), NULL, NULL, NULL,
       any_value(d.n_rows), any_value(d.n_dup) FROM bike_days, d
UNION ALL
SELECT 'rentals', 'double', count(rentals), count(*) - count(rentals), count(DISTINCT rentals), min(rentals),
       max(rentals), avg(rentals), any_value(d.n_rows), any_value(d.n_dup) FROM bike_days, d
UNION ALL
SELECT 'avg_temp', 'double', count(avg_temp), count(*) - count(avg_temp), count(DISTINCT avg_temp), min(avg_temp),
       max(avg_temp), avg(avg_temp), any_value(d.n_rows), any_value(d.n_dup) FROM bike_days, d
UNION ALL
SELECT 'rainfall', 'bigint', count(rainfall), count(*) - count(rainfall), count(DISTINCT rainfall),
       CAST(min(rainfall) AS DOUBLE), CAST(max(rainfall) AS DOUBLE), avg(rainfall), any_value(d.n_rows),
       any_value(d.n_dup) FROM bike_days, d
"""
