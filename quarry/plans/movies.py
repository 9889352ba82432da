"""Movie ratings: validation, the current-rating table, popularity and titles.

Reads ``ratings`` (user_id, movie_id, rating, rated_at) and ``movies`` (the
catalog).  Counts are grouped aggregates with partial aggregation, so a movie
holding a large share of all ratings is combined on the map side before any
shuffle.  Titles are attached after aggregating, one title per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.lookup import names_for, one_name_per_id
from quarry.operators.ranking import top_k
from quarry.sources.tables import read_table
from quarry.storage import folder_names, is_committed, run_folder, write_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)


def valid_ratings(df: DataFrame) -> DataFrame:
    """Rows whose rating is present and from 1 to 5."""
    return df.where(F.col("rating").between(1, 5))


def rating_problem(rating) -> F.Column:
    """Why a rating row is invalid, or null when it is valid."""
    return F.when(rating.isNull(), F.lit("null rating")).when(~rating.between(1, 5), F.lit("rating out of range"))


def load_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid ratings and quarantine the others with their reason.

    Valid rows go to ``<out_dir>/ratings`` unchanged (repeats, re-ratings,
    late rows and unknown movies kept); others to ``<out_dir>/quarantine``
    with reason 'null rating' or 'rating out of range'.
    """
    out_dir = out_dir or run_folder(spark, "tables", "ratings")
    raw = ratings(spark, data_dir)
    write_table(valid_ratings(raw), f"{out_dir}/ratings")
    write_table(
        raw.withColumn("reason", rating_problem(F.col("rating"))).where(F.col("reason").isNotNull()),
        f"{out_dir}/quarantine",
    )
    return spark.read.parquet(f"{out_dir}/ratings")


LOAD_RATINGS_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5"


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies").select("movie_id", "title")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per catalog id: the smallest non-null title by code points."""
    return one_name_per_id(catalog(spark, data_dir), "movie_id", "title")


def titles_for(spark: SparkSession, data_dir: str, wanted: DataFrame) -> DataFrame:
    """Titles of the few movies in ``wanted`` (a top-k result), without reducing the whole catalog."""
    return names_for(catalog(spark, data_dir), wanted, "movie_id", "title")


movie_titles = titles

MOVIE_TITLES_SQL = "SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id"


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null rating value (out-of-range values included), ordered by value."""
    rated = ratings(spark, data_dir).where(F.col("rating").isNotNull())
    return rated.groupBy("rating").agg(F.count("*").alias("n")).orderBy("rating")


RATING_HISTOGRAM_SQL = (
    "SELECT rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating"
)


def rating_counts(df: DataFrame) -> DataFrame:
    """Rating rows per movie, whatever the rating."""
    return df.groupBy("movie_id").agg(F.count("*").alias("n"))


def movie_popularity_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per rated movie with its title, least popular first."""
    counts = rating_counts(ratings(spark, data_dir))
    named = counts.join(titles(spark, data_dir), "movie_id", "left")
    return named.select("movie_id", "n", "title").orderBy(F.col("n").asc(), F.col("movie_id").asc())


_COUNTS_CTE = """
WITH counts AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
     names AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id)
"""

MOVIE_POPULARITY_NAMED_SQL = (
    _COUNTS_CTE + "SELECT c.movie_id, c.n, t.title FROM counts c LEFT JOIN names t USING (movie_id) ORDER BY n, movie_id"
)


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies with titles, ranked from 1 (ties by id).

    Titles are joined after the top-k, to at most ``k`` rows.
    """
    counts = rating_counts(ratings(spark, data_dir))
    best = top_k(counts, [F.col("n").desc(), F.col("movie_id").asc()], k)
    named = best.join(titles_for(spark, data_dir, best), "movie_id", "left")
    return named.select("rank", "movie_id", "n", "title")


MOST_RATED_MOVIES_SQL = (
    _COUNTS_CTE
    + "SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, c.movie_id, c.n, t.title "
    + "FROM counts c LEFT JOIN names t USING (movie_id) ORDER BY n DESC, movie_id LIMIT 10"
)


def distinct_raters_per_movie_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie, within 10% of the true number.

    The sketches are exact for a few users, start small and grow with the
    movie, and merge on the map side, so a heavily rated movie costs one sketch
    per partition.  4,096 registers give a standard error of 1.6%.
    """
    sketches = ratings(spark, data_dir).groupBy("movie_id").agg(F.hll_sketch_agg("user_id", 12).alias("users"))
    return sketches.select("movie_id", F.hll_sketch_estimate("users").alias("est_users"))


# ---------------------------------------------------------------------------
# Current rating per (user, movie), maintained by merging batches
# ---------------------------------------------------------------------------

KEY = ["user_id", "movie_id"]
COMPACT_EVERY = 16


def latest_per_key(df: DataFrame) -> DataFrame:
    """One row per (user, movie): greatest rated_at, then greatest rating.

    The choice is a maximum, so it is associative, commutative and
    idempotent: merging batches in any split, in any order, or twice, gives
    the same table.  Partial aggregation keeps a hot key cheap.
    """
    best = df.groupBy(*KEY).agg(F.max(F.struct("rated_at", "rating")).alias("best"))
    return best.select(*KEY, F.col("best.rating").alias("rating"), F.col("best.rated_at").alias("rated_at"))


def _numbered(spark: SparkSession, table_dir: str, kind: str) -> list[int]:
    names = folder_names(spark, table_dir)
    return sorted(int(name.removeprefix(f"{kind}=")) for name in names if name.startswith(f"{kind}="))


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    """The version numbers of a table, written completely or not."""
    return _numbered(spark, table_dir, "version")


def _stored_parts(spark: SparkSession, table_dir: str) -> tuple[list[str], list[int]]:
    """The folders that make up a current-rating table, and the versions not completely written."""
    parts, last, left_out = [], -1, []
    for number in reversed(_numbered(spark, table_dir, "compacted")):
        folder = f"{table_dir}/compacted={number}"
        if is_committed(spark, f"{folder}/rows"):
            parts, last = [f"{folder}/rows"], number
            left_out = [row["version"] for row in spark.read.parquet(f"{folder}/left_out").collect()]
            break
    unfinished = []
    for version in _versions(spark, table_dir):
        folder = f"{table_dir}/version={version}"
        if version <= last and version not in left_out:
            continue
        if is_committed(spark, folder):
            parts.append(folder)
        else:
            unfinished.append(version)
    return parts, unfinished


def _read_parts(spark: SparkSession, parts: list[str]) -> DataFrame:
    rows = spark.read.parquet(*parts).select(*RATING_COLUMNS)
    return rows if len(parts) == 1 else latest_per_key(rows)


def current_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current-rating table as far as it is completely written, or None if nothing is."""
    parts, _ = _stored_parts(spark, table_dir)
    return _read_parts(spark, parts) if parts else None


def merge_latest(spark: SparkSession, table_dir: str, batch: DataFrame, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Upsert ``batch`` into the current-rating table at ``table_dir`` and return the table.

    New keys are inserted and older ratings replaced; a late row older than
    the stored one never wins.  A merge writes its own batch only, as a new
    version folder (``version=<n>``), and readers combine the versions.  Every
    ``compact_every``-th merge also writes what all versions come to
    (``compacted=<n>``), so a reader opens about that many folders at most.

    A version that a crashed merge left half-written is never read, and a merge
    fails rather than write to a version that another one has begun.  Versions
    still being written during a compaction are noted with it and read later.
    Nothing is removed, so running readers keep their files.
    """
    version = max(_versions(spark, table_dir), default=-1) + 1
    incoming = latest_per_key(valid_ratings(batch.select(*RATING_COLUMNS)))
    incoming.write.mode("errorifexists").parquet(f"{table_dir}/version={version}")
    if (version + 1) % compact_every == 0:
        parts, unfinished = _stored_parts(spark, table_dir)
        target = f"{table_dir}/compacted={version}"
        left_out = spark.createDataFrame([(v,) for v in unfinished], "version bigint")
        left_out.coalesce(1).write.parquet(f"{target}/left_out")
        _read_parts(spark, parts).write.parquet(f"{target}/rows")
    return current_latest(spark, table_dir)


def ratings_latest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all valid ratings into a current-rating table and return it."""
    table_dir = table_dir or run_folder(spark, "tables", "ratings_latest")
    return merge_latest(spark, table_dir, ratings(spark, data_dir))


RATINGS_LATEST_SQL = """
SELECT user_id, movie_id, arg_max(rating, rated_at * 10 + rating) AS rating, max(rated_at) AS rated_at
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id, movie_id
"""


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movie_id, genre)`` for every genre that a movie belongs to, once each."""
    genres = read_table(spark, data_dir, "movies").select("movie_id", F.explode("genres").alias("genre"))
    return genres.where(F.col("genre").isNotNull()).distinct()


def best_movies_by_genre(spark: SparkSession, data_dir: str, support_above: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` movies of every genre with the best mean current rating, ranked from 1.

    Movies need more than ``support_above`` raters.  Ties go to the movie with
    more raters, then to the smaller id.
    """
    current = latest_per_key(valid_ratings(ratings(spark, data_dir)))
    rated = current.groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"), F.count("*").alias("n"))
    genres = movie_genres(spark, data_dir)
    order = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("n"), "movie_id")
    best = (
        rated.where(F.col("n") > support_above).join(genres, "movie_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    )
    return best.join(titles(spark, data_dir), "movie_id", "left").select(
        "genre", "rank", "movie_id", "title", "mean_rating", "n"
    )


BEST_MOVIES_BY_GENRE_SQL = (
    "WITH latest AS (" + RATINGS_LATEST_SQL + """),
rated AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n FROM latest GROUP BY movie_id HAVING count(*) > 50),
genres AS (SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genres) AS genre FROM movies) WHERE genre IS NOT NULL),
names AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id),
ranked AS (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n DESC, movie_id) AS INTEGER) AS rank,
         movie_id, mean_rating, n
  FROM rated JOIN genres USING (movie_id))
SELECT genre, rank, movie_id, title, mean_rating, n FROM ranked LEFT JOIN names USING (movie_id) WHERE rank <= 10
"""
)


def load_movie_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ids and titles of a raw catalog file as a table, and quarantine the lines without them.

    Lines are ISO-8859-1 bytes with fields between ``|``.  A valid one starts
    with a 64-bit id in digits and has a second field, the title, which is kept
    as written (null when empty).  Valid lines go to ``<out_dir>/catalog``, the
    others to ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or run_folder(spark, "tables", "movie_catalog")
    lines = read_table(spark, data_dir, "catalog_lines").select("value")
    fields = F.split(F.decode("value", "ISO-8859-1"), r"\|")
    number = F.get(fields, 0)
    movie_id = F.when(number.rlike("^[0-9]+$") & ~number.contains("\n"), number.try_cast("bigint"))
    parsed = lines.select(
        "value", F.when(F.size(fields) >= 2, movie_id).alias("movie_id"), F.nullif(F.get(fields, 1), F.lit("")).alias("title")
    )
    write_table(parsed.where(F.col("movie_id").isNotNull()).select("movie_id", "title"), f"{out_dir}/catalog")
    write_table(parsed.where(F.col("movie_id").isNull()).select("value"), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/catalog")
