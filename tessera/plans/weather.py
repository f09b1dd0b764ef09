"""Daily weather-station jobs over ``weather_readings``.

Readings are cleaned once (typed date, one row per station/day/element, sentinels and
failed quality checks as nulls); statistics, lags and models read the cleaned rows.
Station series are bounded by a station's record span, so per-station windows and
per-station model fits run as ordinary partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table, write_table, written_table

READING_SCHEMA = ("station string, obs_date string, element string, value int, m_flag string, "
                  "q_flag string, s_flag string, obs_time string")
TENTHS = ["TMAX", "TMIN", "TAVG", "PRCP"]
TEMPERATURES = ["TMAX", "TMIN", "TAVG"]


def _readings(spark, base_dir):
    return read_table(spark, base_dir, "weather_readings", schema=READING_SCHEMA)


def min_temperature_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    ok = (F.col("element") == "TMIN") & (F.col("value") != -9999) & F.col("q_flag").isNull()
    return r.where(ok).groupBy("station").agg(F.min(F.col("value") * F.lit(0.1)).alias("min_temp_c"))


def clean_readings_frames(readings: DataFrame):
    """``(clean, rejects)``; rejects are rows whose ``obs_date`` is not a calendar date."""
    typed = readings.withColumn("__date", F.expr("try_to_date(obs_date, 'yyyyMMdd')"))
    typed = typed.withColumn("__date", F.when(F.col("obs_date").rlike(r"\A[0-9]{8}\z"), F.col("__date")))
    rejects = typed.where(F.col("__date").isNull()).drop("__date").withColumn("reason", F.lit("bad date"))
    good = typed.where(F.col("__date").isNotNull())
    pick = F.max(F.struct(F.col("q_flag").isNull().alias("qok"), F.col("value"), F.col("m_flag"),
                          F.col("q_flag"), F.col("s_flag"), F.col("obs_time"))).alias("k")
    one = good.groupBy("station", F.col("__date").alias("obs_date"), "element").agg(pick)
    v = F.col("k.value")
    si = (F.when((v == -9999) | F.col("k.q_flag").isNotNull(), F.lit(None).cast("double"))
          .when(F.col("element").isin(TENTHS), v / F.lit(10.0))
          .otherwise(v.cast("double")))
    clean = one.select("station", "obs_date", "element", si.alias("value_si"),
                       F.col("k.m_flag").alias("m_flag"), F.col("k.q_flag").alias("q_flag"),
                       F.col("k.s_flag").alias("s_flag"), F.col("k.obs_time").alias("obs_time"))
    return clean, rejects


def clean_weather_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_readings_frames(_readings(spark, base_dir))[0]


def write_clean_weather(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    clean, rejects = clean_readings_frames(_readings(spark, base_dir))
    write_table(clean, f"{out_dir}/readings_clean")
    write_table(rejects, f"{out_dir}/reading_rejects")
    return {"kept": spark.read.parquet(f"{out_dir}/readings_clean").count(),
            "rejected": spark.read.parquet(f"{out_dir}/reading_rejects").count()}


def save_clean_weather(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned readings and the rows with impossible dates; returns the first table as written."""
    return written_table(write_clean_weather, spark, base_dir, "readings_clean", out_dir)


def describe(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group.

    ``percentile`` keeps a map of distinct values per group, so its memory follows the
    number of distinct values, not rows.
    """
    x = F.col(value).cast("double")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    return (df.where(F.col(value).isNotNull()).groupBy(*by)
            .agg(F.count(x).alias("n"), F.avg(x).alias("mean"),
                 F.when(F.count(x) > 1, F.stddev_samp(x)).alias("stddev"),
                 F.min(x).alias("min"), q.alias("__q"), F.max(x).alias("max"))
            .select(*by, "n", "mean", "stddev", "min", F.col("__q")[0].alias("q1"),
                    F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"), "max"))


def weather_element_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe(clean_weather_readings(spark, base_dir), "value_si", ["element"])


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group (two passes)."""
    x = F.col(value)
    vals = df.where(x.isNotNull())
    quart = (vals.groupBy(*by).agg(F.percentile(x, [0.25, 0.75]).alias("__q"))
             .select(*by, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3"))
             .withColumn("iqr", F.col("q3") - F.col("q1")))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    return (vals.join(F.broadcast(quart), by)
            .groupBy(*by, "q1", "q3", "iqr")
            .agg(F.min(F.when(x >= lo, x)).alias("lower_whisker"),
                 F.max(F.when(x <= hi, x)).alias("upper_whisker"),
                 F.count_if((x < lo) | (x > hi)).alias("outliers")))


def temperature_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_weather_readings(spark, base_dir).where(F.col("element").isin(TEMPERATURES))
    return box_stats(clean, "value_si", ["element"]).select(
        "element", "q1", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def lag_features(df: DataFrame, key: str, t: str, value: str, p: int) -> DataFrame:
    """Lags 1..p of ``value`` per ``key`` ordered by ``t``; the first p rows are dropped."""
    w = Window.partitionBy(key).orderBy(t)
    out = df.withColumn("__rn", F.row_number().over(w))
    for i in range(1, p + 1):
        out = out.withColumn(f"lag{i}", F.lag(value, i).over(w))
    return out.where(F.col("__rn") > p).drop("__rn")


def tmax_series(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_weather_readings(spark, base_dir)
    return clean.where((F.col("element") == "TMAX") & F.col("value_si").isNotNull()).select(
        "station", "obs_date", F.col("value_si").alias("tmax"))


def tmax_lag_features(spark: SparkSession, base_dir: str, p: int = 3) -> DataFrame:
    return lag_features(tmax_series(spark, base_dir), "station", "obs_date", "tmax", p).select(
        "station", "obs_date", "tmax", *[f"lag{i}" for i in range(1, p + 1)])


def impute(df: DataFrame, value: str, by: list[str], strategy="mean") -> DataFrame:
    """Fill nulls of ``value`` with the group mean, the group mode (smallest on ties) or a constant."""
    x = F.col(value)
    if strategy == "mean":
        fill = df.groupBy(*by).agg(F.avg(x).alias("__fill"))
    elif strategy == "mode":
        counts = df.where(x.isNotNull()).groupBy(*by, x.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
        fill = counts.groupBy(*by).agg(F.max(F.struct(F.col("__c"), -F.col("__v"))).alias("__m")).select(
            *by, (-F.col("__m.col2")).alias("__fill"))
    else:
        return df.select("*", F.coalesce(x, F.lit(float(strategy))).alias("__filled"), x.isNull().alias("filled")
                         ).drop(value).withColumnRenamed("__filled", value)
    out = df.join(fill, by, "left")
    return (out.withColumn("filled", x.isNull() & F.col("__fill").isNotNull())
            .withColumn(value, F.coalesce(x, F.col("__fill"))).drop("__fill"))


def impute_tmax(spark: SparkSession, base_dir: str, strategy="mean") -> DataFrame:
    tmax = clean_weather_readings(spark, base_dir).where(F.col("element") == "TMAX")
    return impute(tmax.select("station", "obs_date", "value_si"), "value_si", ["station"], strategy).select(
        "station", "obs_date", "value_si", "filled")


_CLEAN_SQL = """
WITH t AS (SELECT *, try_strptime(obs_date, '%Y%m%d')::DATE AS d FROM weather_readings
           WHERE regexp_full_match(obs_date, '[0-9]{8}')),
o AS (SELECT station, d AS obs_date, element,
             arg_max(struct_pack(value := value, m_flag := m_flag, q_flag := q_flag, s_flag := s_flag, obs_time := obs_time),
                     struct_pack(qok := q_flag IS NULL, value := value, m_flag := m_flag, q_flag := q_flag,
                                 s_flag := s_flag, obs_time := obs_time)) AS k
      FROM t WHERE d IS NOT NULL GROUP BY station, d, element)
SELECT station, obs_date, element,
  CASE WHEN k.value = -9999 OR k.q_flag IS NOT NULL THEN NULL
       WHEN element IN ('TMAX', 'TMIN', 'TAVG', 'PRCP') THEN k.value / 10.0 ELSE k.value::DOUBLE END AS value_si,
  k.m_flag AS m_flag, k.q_flag AS q_flag, k.s_flag AS s_flag, k.obs_time AS obs_time
FROM o
"""

CLEAN_WEATHER_READINGS_SQL = _CLEAN_SQL

MIN_TEMPERATURE_BY_STATION_SQL = """
SELECT station, min(value * 0.1) AS min_temp_c FROM weather_readings
WHERE element = 'TMIN' AND value <> -9999 AND q_flag IS NULL GROUP BY station
"""

WEATHER_ELEMENT_STATS_SQL = f"""
SELECT element, count(value_si) AS n, avg(value_si) AS mean,
       CASE WHEN count(value_si) > 1 THEN stddev_samp(value_si) END AS stddev, min(value_si) AS min,
       quantile_cont(value_si, 0.25) AS q1, quantile_cont(value_si, 0.5) AS median,
       quantile_cont(value_si, 0.75) AS q3, max(value_si) AS max
FROM ({_CLEAN_SQL}) WHERE value_si IS NOT NULL GROUP BY element
"""

TEMPERATURE_BOX_STATS_SQL = f"""
WITH c AS (SELECT element, value_si AS v FROM ({_CLEAN_SQL}) WHERE value_si IS NOT NULL AND element IN ('TMAX', 'TMIN', 'TAVG')),
q AS (SELECT element, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM c GROUP BY element)
SELECT element, q1, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM c JOIN q USING (element) GROUP BY element, q1, q3
"""

TMAX_LAG_FEATURES_SQL = f"""
WITH s AS (SELECT station, obs_date, value_si AS tmax FROM ({_CLEAN_SQL}) WHERE element = 'TMAX' AND value_si IS NOT NULL),
l AS (SELECT *, row_number() OVER w AS rn, lag(tmax, 1) OVER w AS lag1, lag(tmax, 2) OVER w AS lag2,
             lag(tmax, 3) OVER w AS lag3 FROM s WINDOW w AS (PARTITION BY station ORDER BY obs_date))
SELECT station, obs_date, tmax, lag1, lag2, lag3 FROM l WHERE rn > 3
"""

IMPUTE_TMAX_SQL = f"""
WITH t AS (SELECT station, obs_date, value_si FROM ({_CLEAN_SQL}) WHERE element = 'TMAX'),
m AS (SELECT station, avg(value_si) AS m FROM t GROUP BY station)
SELECT station, obs_date, coalesce(value_si, m) AS value_si, (value_si IS NULL AND m IS NOT NULL) AS filled
FROM t JOIN m USING (station)
"""
