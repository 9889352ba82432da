"""Viewers: what was known before each of their ratings, and segments by taste.

Reads ``ratings`` and the genres of ``movies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.history import with_earlier
from quarry.operators.segments import with_segment
from quarry.plans.movies import movie_genres, ratings, valid_ratings
from quarry.storage import StepTable, run_folder, write_table

# About how many ratings a task groups by user.
TASK_RATINGS = 400_000


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid rating with the number and mean of its user's and its movie's earlier ratings.

    Only ratings with a smaller ``rated_at`` are seen, so a model trained on
    these features knows nothing of the future.
    """
    rows = valid_ratings(ratings(spark, data_dir)).distinct()
    return with_earlier(with_earlier(rows, "user_id", "rated_at", "rating", "user"), "movie_id", "rated_at", "rating", "movie")


RATING_HISTORY_FEATURES_SQL = """
SELECT *,
       count(*) OVER by_user AS user_n, avg(rating) OVER by_user AS user_mean,
       count(*) OVER by_movie AS movie_n, avg(rating) OVER by_movie AS movie_mean
FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5)
WINDOW by_user AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_movie AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def genre_profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """``(user_id, profile)``: the share of each genre in all that a user rated, and the genres in that order.

    A movie counts once for each of its genres, however often it was rated.
    Every user's ratings are dealt to one task, and tasks hold few users.
    """
    genres = movie_genres(spark, data_dir)
    names = [row["genre"] for row in genres.select("genre").distinct().orderBy("genre").collect()]  # a few dozen
    rows = valid_ratings(ratings(spark, data_dir)).select("user_id", "movie_id")
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // TASK_RATINGS))
    named = rows.join(genres.groupBy("movie_id").agg(F.collect_list("genre").alias("genres")), "movie_id")
    watched = named.repartition(tasks, "user_id").distinct().select("user_id", F.explode("genres").alias("genre"))
    shares = [F.count_if(F.col("genre") == name) / F.count("*") for name in names]
    return watched.groupBy("user_id").agg(F.array(*shares).cast("array<double>").alias("profile")), names


def viewer_segments(spark: SparkSession, data_dir: str, k: int = 8, out_dir: str | None = None) -> DataFrame:
    """The segment of every user, from 1 to ``k``, by the genres that they watch.

    ``<out_dir>/segments`` describes the segments: ``(segment, users, genre, share)``
    with the mean share of every genre.
    """
    out_dir = out_dir or run_folder(spark, "tables", "viewer_segments")
    profiles, genres = genre_profiles(spark, data_dir)
    users = StepTable(spark, "viewers").write(profiles)
    write_table(with_segment(users, "profile", k), f"{out_dir}/users")
    found = spark.read.parquet(f"{out_dir}/users")
    means = found.groupBy("segment").agg(
        F.count("*").alias("users"), F.array(*[F.avg(F.get("profile", i)) for i in range(len(genres))]).alias("shares")
    )
    named = F.arrays_zip(F.array(*map(F.lit, genres)).cast("array<string>").alias("genre"), F.col("shares").cast("array<double>").alias("share"))
    write_table(means.select("segment", "users", F.inline(named)), f"{out_dir}/segments")
    return found.select("user_id", "segment")
