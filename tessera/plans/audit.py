"""Audit of raw tables before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.constraints import MaxLength, NotNull, Reference, Rule, audit_tables
from tessera.sources.tables import read_table

RAW_RULES: list[Rule] = [
    NotNull("nn_ratings_rating", "ratings", "rating"),
    NotNull("nn_posts_lang", "posts", "lang"),
    NotNull("nn_movies_release_date", "movies", "release_date"),
    MaxLength("len_character_names_name", "character_names", "name", 20),
    MaxLength("len_movies_title", "movies", "title", 50),
    MaxLength("len_weather_readings_station", "weather_readings", "station", 11),
    MaxLength("len_weather_readings_obs_date", "weather_readings", "obs_date", 8),
    MaxLength("len_weather_readings_element", "weather_readings", "element", 4),
    Reference("fk_weather_readings_tmin", "weather_readings", ("station", "obs_date"), "weather_readings", ("station", "obs_date"),
              "element = 'TMIN'", "element = 'TMAX'"),
    Reference("fk_posts_reply", "posts", ("reply_to", "lang"), "posts", ("post_id", "lang")),
]

RAW_CONSTRAINTS_SQL = """
SELECT 'nn_ratings_rating' AS constraint_name, 'ratings' AS table_name, count(*) AS violations FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'nn_posts_lang', 'posts', count(*) FROM posts WHERE lang IS NULL
UNION ALL SELECT 'nn_movies_release_date', 'movies', count(*) FROM movies WHERE release_date IS NULL
UNION ALL SELECT 'len_character_names_name', 'character_names', count(*) FROM character_names WHERE length(name) > 20
UNION ALL SELECT 'len_movies_title', 'movies', count(*) FROM movies WHERE length(title) > 50
UNION ALL SELECT 'len_weather_readings_station', 'weather_readings', count(*) FROM weather_readings WHERE length(station) > 11
UNION ALL SELECT 'len_weather_readings_obs_date', 'weather_readings', count(*) FROM weather_readings WHERE length(obs_date) > 8
UNION ALL SELECT 'len_weather_readings_element', 'weather_readings', count(*) FROM weather_readings WHERE length(element) > 4
UNION ALL SELECT 'fk_weather_readings_tmin', 'weather_readings', count(*) FROM weather_readings c WHERE element = 'TMIN' AND NOT EXISTS (
  SELECT 1 FROM weather_readings p WHERE p.element = 'TMAX' AND p.station = c.station AND p.obs_date = c.obs_date)
UNION ALL SELECT 'fk_posts_reply', 'posts', count(*) FROM posts c WHERE reply_to IS NOT NULL AND lang IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM posts p WHERE p.post_id = c.reply_to AND p.lang = c.lang)
"""


def raw_constraint_check(spark: SparkSession, base_dir: str, rules: list[Rule] = RAW_RULES) -> DataFrame:
    """Violations of every rule, 0 included."""
    return audit_tables(spark, lambda name: read_table(spark, base_dir, name), rules)
