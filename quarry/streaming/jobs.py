"""Streaming versions of the counting and extreme-value analyses.

Every job has the same shape: a streaming source over a folder of Parquet
files, a grouped aggregation whose running state Spark keeps in its state
store, and a keyed result table (see ``results``).  The public functions take
the source folder, a file-name pattern, the result and checkpoint folders, and
an optional cap on files per micro-batch.  Running a job again with the same
folders resumes from the checkpoint.

No watermark is needed: every aggregation here is keyed by a value whose
number is small compared with the rows (stations, movies, rating values,
calendar days, words), and late rows must never be dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.numeric import MONEY, fahrenheit_2dp, to_money
from quarry.operators.graph import parse_adjacency
from quarry.operators.lookup import one_name_per_id
from quarry.operators.text import word_occurrences
from quarry.storage import is_folder, run_folder

from .results import read_current, run_until_caught_up, stream_source


@dataclass
class StreamFolders:
    """Where a stream reads, writes its result and keeps its progress."""

    source_dir: str
    glob: str | None
    result_dir: str
    checkpoint_dir: str
    max_files_per_trigger: int | None = None

    @classmethod
    def for_table(
        cls, spark: SparkSession, data_dir: str, table: str, name: str, run_dir: str | None = None
    ) -> "StreamFolders":
        """Stream the stored table ``<data_dir>/<table>.parquet``, a single file or a folder of parts.

        The result and the progress are kept in ``run_dir``, or in a new folder without one.
        """
        base = (run_dir or run_folder(spark, "streams", name)).rstrip("/")
        path = f"{data_dir.rstrip('/')}/{table}.parquet"
        if is_folder(spark, path):
            return cls(path, None, f"{base}/result", f"{base}/checkpoint")
        # One file: stream the data folder, keeping only that file name.
        return cls(data_dir, f"{table}.parquet", f"{base}/result", f"{base}/checkpoint")

    def source(self, spark: SparkSession) -> DataFrame:
        return stream_source(spark, self.source_dir, self.glob, self.max_files_per_trigger)


def _run(spark, aggregated: DataFrame, folders: StreamFolders, keys, schema: StructType, finish=None) -> DataFrame:
    run_until_caught_up(aggregated, folders.result_dir, folders.checkpoint_dir, keys, finish)
    return read_current(spark, folders.result_dir, keys, schema)


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def customer_spend_totals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Running exact total per customer; 0.00 when all its amounts are null."""
    src = folders.source(spark)
    agg = src.groupBy("customer_id").agg(F.sum(to_money(F.col("amount"))).alias("total"))
    cur = _run(spark, agg, folders, ["customer_id"], _schema("customer_id bigint, total decimal(28,2)"))
    return cur.select("customer_id", F.coalesce("total", F.lit(0)).cast(MONEY).alias("total"))


def rating_value_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Running rows per non-null rating value."""
    src = folders.source(spark).where(F.col("rating").isNotNull())
    agg = src.groupBy("rating").agg(F.count("*").alias("n"))
    return _run(spark, agg, folders, ["rating"], _schema("rating int, n bigint"))


def movie_rating_counts(spark: SparkSession, folders: StreamFolders, catalog: DataFrame) -> DataFrame:
    """Running rating rows per movie, with the title from the fixed ``catalog`` table."""
    names = one_name_per_id(catalog.select("movie_id", "title"), "movie_id", "title")
    agg = folders.source(spark).groupBy("movie_id").agg(F.count("*").alias("n"))

    def with_titles(changed: DataFrame) -> DataFrame:
        return changed.join(names, "movie_id", "left").select("movie_id", "n", "title")

    return _run(spark, agg, folders, ["movie_id"], _schema("movie_id bigint, n bigint, title string"), with_titles)


def ratings_per_day(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Running rating events per UTC calendar day of ``rated_at`` (Unix seconds).

    Every row counts however late it arrives; the state is one counter per day.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    agg = folders.source(spark).groupBy(day.alias("day")).agg(F.count("*").alias("n"))
    return _run(spark, agg, folders, ["day"], _schema("day date, n bigint"))


RATINGS_PER_DAY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS day, count(*) AS n
FROM ratings GROUP BY 1
"""


def hero_degree_totals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Running neighbour entries per hero over all lines seen."""
    adjacency = parse_adjacency(folders.source(spark)).where(F.col("hero_id").isNotNull())
    agg = adjacency.groupBy("hero_id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))
    return _run(spark, agg, folders, ["hero_id"], _schema("hero_id bigint, degree bigint"))


def station_min_tmin(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Running lowest TMIN per station, reported in Fahrenheit."""
    src = folders.source(spark).where((F.col("measure_type") == "TMIN") & F.col("temperature").isNotNull())
    agg = src.groupBy("station_id").agg(F.min("temperature").alias("lowest"))
    cur = _run(spark, agg, folders, ["station_id"], _schema("station_id string, lowest float"))
    return cur.select("station_id", fahrenheit_2dp(F.col("lowest")).alias("min_temp_f"))


def word_totals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Running counts of lower-cased Unicode words."""
    words = word_occurrences(folders.source(spark), "unicode")
    agg = words.groupBy("word").agg(F.count("*").alias("n"))
    return _run(spark, agg, folders, ["word"], _schema("word string, n bigint"))


# Entry points over a data folder: each call reads the stored table as a stream
# and returns the result table once it has caught up.  Called again with the same
# ``run_dir``, a stream resumes and reads only the files that are new.


def customer_spend_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running exact spend per customer over the stored purchases, read as a stream."""
    return customer_spend_totals(spark, StreamFolders.for_table(spark, data_dir, "purchases", "customer_spend", run_dir))


def rating_histogram_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running rows per rating value over the stored ratings, read as a stream."""
    return rating_value_counts(spark, StreamFolders.for_table(spark, data_dir, "ratings", "rating_histogram", run_dir))


def movie_popularity_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running rating rows per movie, with titles, over the stored ratings read as a stream."""
    catalog = spark.read.parquet(f"{data_dir.rstrip('/')}/movies.parquet")
    folders = StreamFolders.for_table(spark, data_dir, "ratings", "movie_popularity", run_dir)
    return movie_rating_counts(spark, folders, catalog)


def ratings_per_day_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running rating events per UTC day over the stored ratings, read as a stream."""
    return ratings_per_day(spark, StreamFolders.for_table(spark, data_dir, "ratings", "ratings_per_day", run_dir))


def hero_degrees_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running neighbour entries per hero over the stored adjacency lines, read as a stream."""
    return hero_degree_totals(spark, StreamFolders.for_table(spark, data_dir, "hero_links", "hero_degrees", run_dir))


def station_min_temperature_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running lowest TMIN per station in Fahrenheit over the stored observations, read as a stream."""
    return station_min_tmin(spark, StreamFolders.for_table(spark, data_dir, "weather_obs", "station_min_temperature", run_dir))


def word_count_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running Unicode word counts over the stored book lines, read as a stream."""
    return word_totals(spark, StreamFolders.for_table(spark, data_dir, "book_lines", "word_count", run_dir))
