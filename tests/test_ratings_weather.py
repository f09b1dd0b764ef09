import pytest
from pyspark.sql import functions as F

from tessera.plans import ratings as RT
from tessera.plans import weather as WE
from tests.conftest import assert_same_rows

CASES = [
    (RT.clean_ratings, RT.CLEAN_RATINGS_SQL),
    (RT.rating_histogram, RT.RATING_HISTOGRAM_SQL),
    (RT.movie_rating_stats, RT.MOVIE_RATING_STATS_SQL),
    (WE.min_temperature_by_station, WE.MIN_TEMPERATURE_BY_STATION_SQL),
    (WE.clean_weather_readings, WE.CLEAN_WEATHER_READINGS_SQL),
    (WE.weather_element_stats, WE.WEATHER_ELEMENT_STATS_SQL),
    (WE.temperature_box_stats, WE.TEMPERATURE_BOX_STATS_SQL),
    (WE.tmax_lag_features, WE.TMAX_LAG_FEATURES_SQL),
    (WE.impute_tmax, WE.IMPUTE_TMAX_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_match_sql(spark, data_dir, fn, sql):
    assert_same_rows(fn(spark, data_dir), sql, data_dir)


def test_recommendations_properties(spark, data_dir):
    recs = RT.movie_recommendations(spark, data_dir).toPandas()
    assert len(recs) == 30
    for _u, g in recs.groupby("user_id"):
        g = g.sort_values("rank")
        assert g["movie_id"].nunique() == 10
        assert (g["predicted_rating"].diff().dropna() <= 1e-12).all()


def test_impute_mode_picks_smallest_on_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("b", None)], "station string, value_si double")
    out = {(r.station, r.value_si, r.filled) for r in WE.impute(df, "value_si", ["station"], "mode").collect()}
    assert ("a", 1.0, True) in out and ("b", None, False) in out
