"""Movie-rating jobs over ``ratings`` and ``movies``.

Popular movies are heavily skewed: per-movie aggregates are partially aggregated before
their shuffle, and the fixed-size ``movies`` table is attached by a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.operators.similarity import similar_items
from tessera.session import scratch_path
from tessera.sources.tables import read_table, write_table, written_table

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
TUNING = "rank int, regularisation double, validation_rmse double, chosen boolean, test_rmse double, baseline_rmse double"
MOVIE_SCHEMA = "movie_id bigint, title string, genres string, release_date string"


def _ratings(spark, base_dir):
    return read_table(spark, base_dir, "ratings", schema=RATING_SCHEMA)


def _movies(spark, base_dir):
    return read_table(spark, base_dir, "movies", schema=MOVIE_SCHEMA)


def clean_ratings_frames(ratings: DataFrame, movies: DataFrame):
    """``(clean, rejects)``: valid ratings, latest per (user, movie); rejects with a reason."""
    known = bounded_broadcast(movies.select("movie_id", F.lit(True).alias("__known")).distinct())
    tagged = ratings.join(known, "movie_id", "left").withColumn(
        "reason",
        F.when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), F.lit("bad rating"))
        .when(F.col("__known").isNull(), F.lit("unknown movie")))
    valid = tagged.where(F.col("reason").isNull())
    latest = (valid.groupBy("user_id", "movie_id")
              .agg(F.max(F.struct("rated_at", "rating")).alias("__k"))
              .select("user_id", "movie_id", F.col("__k.rating").alias("rating"), F.col("__k.rated_at").alias("rated_at")))
    rejects = tagged.where(F.col("reason").isNotNull()).select("user_id", "movie_id", "rating", "rated_at", "reason")
    return latest, rejects


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_ratings_frames(_ratings(spark, base_dir), _movies(spark, base_dir))[0]


def write_clean_ratings(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    clean, rejects = clean_ratings_frames(_ratings(spark, base_dir), _movies(spark, base_dir))
    write_table(clean, f"{out_dir}/ratings_clean")
    write_table(rejects, f"{out_dir}/rating_rejects")
    return {"kept": spark.read.parquet(f"{out_dir}/ratings_clean").count(),
            "rejected": spark.read.parquet(f"{out_dir}/rating_rejects").count()}


def save_clean_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned ratings and the rejected rows; returns the first table as written."""
    return written_table(write_clean_ratings, spark, base_dir, "ratings_clean", out_dir)


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ratings(spark, base_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _ratings(spark, base_dir).where(F.col("rating").between(1, 5))
    stats = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                      F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    titles = bounded_broadcast(_movies(spark, base_dir).select("movie_id", "title"))
    return stats.join(titles, "movie_id", "left").select("movie_id", "title", "n_ratings", "mean_rating")


def most_active_users(clean: DataFrame, n: int = 3) -> list[int]:
    top = (clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
           .orderBy(F.col("c").desc(), F.col("user_id")).limit(n).collect())
    return [r["user_id"] for r in top]


def fit_als(clean: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = 42):
    from pyspark.ml.recommendation import ALS
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user_id", itemCol="movie_id",
              ratingCol="rating", implicitPrefs=False, coldStartStrategy="drop", seed=seed)
    return als.fit(clean.select("user_id", "movie_id", F.col("rating").cast("float")))


def recommend(model, users: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` items per user with titles; rated items are not excluded."""
    recs = model.recommendForUserSubset(users, k)
    flat = recs.select("user_id", F.posexplode("recommendations").alias("__p", "r")).select(
        "user_id", F.col("r.movie_id").cast("bigint").alias("movie_id"),
        F.col("r.rating").cast("double").alias("predicted_rating"))
    w = Window.partitionBy("user_id").orderBy(F.col("predicted_rating").desc(), F.col("movie_id"))
    ranked = flat.withColumn("rank", F.row_number().over(w).cast("int"))
    titles = bounded_broadcast(movies.select("movie_id", "title"))
    return ranked.join(titles, "movie_id", "left").select("user_id", "rank", "movie_id", "title", "predicted_rating")


def movie_recommendations(spark: SparkSession, base_dir: str, users=None, model_dir: str | None = None) -> DataFrame:
    """Explicit ALS (rank 10, 5 iterations, reg 0.01) on clean ratings; ten picks per user."""
    clean = clean_ratings(spark, base_dir).cache()
    model = fit_als(clean)
    model.write().overwrite().save(model_dir or scratch_path(spark, "models", "als"))
    ids = users if users is not None else most_active_users(clean)
    user_df = spark.createDataFrame([(int(u),) for u in ids], "user_id bigint").select(F.col("user_id").cast("int"))
    return recommend(model, user_df, _movies(spark, base_dir))


def split_by_time(clean: DataFrame, share: int = 10) -> DataFrame:
    """Adds ``part``: each user's latest ``1/share`` of ratings is "test", as many before them "validation", the rest "train"."""
    order = Window.partitionBy("user_id").orderBy("rated_at", "movie_id")
    held = F.floor(F.count("movie_id").over(Window.partitionBy("user_id")) / share)
    left = F.count("movie_id").over(Window.partitionBy("user_id")) - F.row_number().over(order)
    return clean.withColumn("part", F.when(left < held, "test").when(left < 2 * held, "validation").otherwise("train"))


def tune_recommender(spark: SparkSession, base_dir: str, ranks=(5, 10), regularisations=(0.01, 0.1, 0.3), out_dir: str | None = None) -> DataFrame:
    """Validation error of every rank and regularisation, and the test error of the best model, which is saved.

    Ratings of movies that the fitted rows don't hold are left out of the errors; an error
    without ratings is null.
    """
    parts = split_by_time(clean_ratings(spark, base_dir)).cache()
    train, validation, test = (parts.where(F.col("part") == p) for p in ("train", "validation", "test"))

    def error(predicted: DataFrame, guess: str = "prediction") -> float | None:
        return predicted.agg(F.sqrt(F.avg((F.col("rating") - F.col(guess)) ** 2))).first()[0]

    found = [(rank, reg, error(fit_als(train, rank, reg=reg).transform(validation))) for rank in ranks for reg in regularisations] if not train.isEmpty() else []
    if not found:
        return spark.createDataFrame([], TUNING)
    best = min(found, key=lambda f: (f[2] is None, f[2], f[0], f[1]))
    fitted = parts.where("part <> 'test'")
    model = fit_als(fitted, best[0], reg=best[1])
    model.write().overwrite().save(f"{out_dir or scratch_path(spark, 'tuned_recommender')}/model")
    mean = fitted.agg(F.avg("rating")).first()[0]
    baseline = error(test.join(fitted.select("movie_id").distinct(), "movie_id", "left_semi").withColumn("mean", F.lit(mean)), "mean")
    test_error = error(model.transform(test))
    parts.unpersist()
    return spark.createDataFrame([(*f, f == best, test_error if f == best else None, baseline) for f in found], TUNING)


def similar_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every movie the ``k`` movies most alike by who rated them and how, with titles."""
    ratings = clean_ratings(spark, base_dir).select(F.col("user_id").alias("user"), F.col("movie_id").alias("item"), F.col("rating").cast("double").alias("value"))
    titles = bounded_broadcast(_movies(spark, base_dir).select("movie_id", "title"))
    alike = similar_items(ratings, k).withColumnsRenamed({"item": "movie_id", "similar": "similar_id"})
    return (alike.join(titles, "movie_id", "left")
            .join(titles.withColumnsRenamed({"movie_id": "similar_id", "title": "similar_title"}), "similar_id", "left")
            .select("movie_id", "rank", "title", "similar_id", "similar_title", "common_users", "similarity"))


CLEAN_RATINGS_SQL = """
WITH v AS (SELECT r.* FROM ratings r WHERE r.rating BETWEEN 1 AND 5 AND r.movie_id IN (SELECT movie_id FROM movies))
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM v GROUP BY user_id, movie_id
"""

SIMILAR_MOVIES_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}),
norms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM r GROUP BY movie_id),
pairs AS (SELECT x.movie_id, y.movie_id AS similar_id, count(*) AS common_users, sum(x.rating * y.rating)::DOUBLE AS product
          FROM r x JOIN r y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY ALL),
alike AS (SELECT p.movie_id, similar_id, common_users, product / (a.norm * b.norm) AS similarity
          FROM pairs p JOIN norms a ON a.movie_id = p.movie_id JOIN norms b ON b.movie_id = similar_id)
SELECT s.movie_id, row_number() OVER (PARTITION BY s.movie_id ORDER BY round(similarity, 9) DESC, similar_id)::INT AS rank,
       m.title, similar_id, n.title AS similar_title, common_users, similarity
FROM alike s JOIN movies m ON m.movie_id = s.movie_id JOIN movies n ON n.movie_id = similar_id QUALIFY rank <= 10
"""

RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"

MOVIE_RATING_STATS_SQL = """
SELECT r.movie_id, m.title, count(*) AS n_ratings, avg(r.rating::DOUBLE) AS mean_rating
FROM ratings r LEFT JOIN movies m USING (movie_id) WHERE r.rating BETWEEN 1 AND 5
GROUP BY r.movie_id, m.title
"""


def cocluster_ratings(spark: SparkSession, base_dir: str, k: int = 5, iterations: int = 30, seed: int = 42) -> DataFrame:
    """Spectral co-clustering of users and movies (Dhillon, 2001).

    The clean rating matrix is degree-normalised, its leading singular vectors are found by
    subspace iteration (each step two joins and grouped sums; only (l+1)^2 Gram matrices
    reach the driver), and users and movies are clustered together with k-means.
    """
    import math as _m
    import numpy as _np
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from tessera.functions.hashing import md5_u32
    from tessera.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    r = clean_ratings(spark, base_dir).select("user_id", "movie_id", F.col("rating").cast("double").alias("r"))
    du = r.groupBy("user_id").agg(F.sum("r").alias("du"))
    dm = r.groupBy("movie_id").agg(F.sum("r").alias("dm"))
    an = (r.join(du, "user_id").join(dm, "movie_id")
          .select("user_id", "movie_id", (F.col("r") / F.sqrt(F.col("du") * F.col("dm"))).alias("a"))).checkpoint()
    l = max(1, int(_m.ceil(_m.log2(k))))
    q = l + 1
    v = dm.select("movie_id", *[((md5_u32(F.concat_ws(":", F.lit(seed + j), F.col("movie_id"))) / F.lit(4294967296.0)) - 0.5)
                                .alias(f"v{j}") for j in range(q)])

    def orthonormal(df, key, cols):
        g = df.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in cols for b in cols]).first()
        G = _np.array([[g[f"{a}_{b}"] for b in cols] for a in cols])
        L_ = _np.linalg.cholesky(G + 1e-12 * _np.eye(len(cols)))
        R = _np.linalg.inv(L_).T
        return df.select(key, *[sum((F.col(cols[i]) * float(R[i, j]) for i in range(len(cols))), F.lit(0.0)).alias(cols[j])
                                for j in range(len(cols))])

    vcols = [f"v{j}" for j in range(q)]
    ucols = [f"u{j}" for j in range(q)]
    v = orthonormal(v, "movie_id", vcols).checkpoint()
    for _it in range(iterations):
        u = an.join(v, "movie_id").groupBy("user_id").agg(*[F.sum(F.col("a") * F.col(f"v{j}")).alias(f"u{j}") for j in range(q)])
        v = an.join(u, "user_id").groupBy("movie_id").agg(*[F.sum(F.col("a") * F.col(f"u{j}")).alias(f"v{j}") for j in range(q)])
        v = orthonormal(v, "movie_id", vcols).checkpoint()
    u = an.join(v, "movie_id").groupBy("user_id").agg(*[F.sum(F.col("a") * F.col(f"v{j}")).alias(f"u{j}") for j in range(q)])
    u = orthonormal(u, "user_id", ucols)
    zu = u.join(du, "user_id").select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                                      F.array(*[F.col(f"u{j}") / F.sqrt("du") for j in range(1, q)]).alias("z"))
    zm = v.join(dm, "movie_id").select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"),
                                       F.array(*[F.col(f"v{j}") / F.sqrt("dm") for j in range(1, q)]).alias("z"))
    z = zu.unionByName(zm).withColumn("features", array_to_vector("z")).cache()
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(z)
    return model.transform(z).select("kind", "id", F.col("prediction").cast("int").alias("cluster"))
