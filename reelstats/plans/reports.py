"""The nine delivered reports and one entry point that runs them all.

Each report computes its main result and side outputs, writes every output as a
new complete version under ``<out_dir>/<report>/<output>`` (see
:mod:`reelstats.sources.storage`), and returns the main result as written. A
rerun writes fresh versions, which replace what readers see. The film rankings
are drawn from one stored summary of the rating log, which the reports of one
table bundle share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.ranking import top_k
from reelstats.plans import audience, catalog, rankings, stats
from reelstats.plans.audience_summary import favourites, film_means, film_totals, shared_summary
from reelstats.sources import storage
from reelstats.sources.tables import Tables, tables

MAIN = "main"


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return (out_dir or storage.shared_path(spark, "reports")).rstrip("/")


def _write(spark: SparkSession, out_dir: str | None, report: str, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish each output of a report and return what was written, by output name."""
    root = _root(spark, out_dir)
    return {name: storage.publish_and_read(df, f"{root}/{report}/{name}") for name, df in outputs.items()}


def table_counts(t: Tables) -> DataFrame:
    """One row with the row count of each of the four tables.

    The four counts are unioned as (table, n) rows and pivoted into one row by a
    conditional max, so no join is needed.
    """
    counts = (
        t.occupations.agg(F.lit("occupation_count").alias("name"), F.count(F.lit(1)).alias("n"))
        .unionByName(t.films.agg(F.lit("movie_count").alias("name"), F.count(F.lit(1)).alias("n")))
        .unionByName(t.viewers.agg(F.lit("user_count").alias("name"), F.count(F.lit(1)).alias("n")))
        .unionByName(t.ratings.agg(F.lit("rating_count").alias("name"), F.count(F.lit(1)).alias("n")))
    )
    names = ["occupation_count", "movie_count", "user_count", "rating_count"]
    return counts.agg(*[F.max(F.when(F.col("name") == c, F.col("n"))).alias(c) for c in names])


TABLE_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM occupation_codes) AS occupation_count, (SELECT COUNT(*) FROM films) AS movie_count,
       (SELECT COUNT(*) FROM viewers) AS user_count, (SELECT COUNT(*) FROM rating_log) AS rating_count
"""


def table_sizes_report(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Row counts of the four tables; side output: every viewer with their occupation name."""
    t = tables(spark, source)
    written = _write(spark, out_dir, "table_sizes_report", {
        MAIN: table_counts(t),
        "users_with_occupation": audience.occupation_listing(t.viewers, t.occupations),
    })
    return written[MAIN]


def viewing_history_report(
    spark: SparkSession, source: "str | Tables", user_id: int = 20, out_dir: str | None = None
) -> DataFrame:
    """One viewer's ratings of catalogue films by movie_id; side output: their count."""
    t = tables(spark, source)
    history = audience.history_rows(t.ratings, t.films, user_id).select("movie_id", "user_id", "title", "genres")
    written = _write(spark, out_dir, "viewing_history_report", {
        MAIN: history.orderBy("movie_id"),
        "watch_count": history.agg(F.count(F.lit(1)).alias("watch_count")),
    })
    return written[MAIN].orderBy("movie_id")


VIEWING_HISTORY_REPORT_SQL = """
SELECT r.movie_id, r.user_id, f.title, f.genres FROM rating_log r JOIN films f ON r.movie_id = f.movie_id
WHERE r.user_id = 20 ORDER BY r.movie_id
"""


def movie_rankings_report(spark: SparkSession, source: "str | Tables", n: int = 10, out_dir: str | None = None) -> DataFrame:
    """Catalogue films by mean rating with details; side outputs: top by mean and by rows over all ids."""
    t = tables(spark, source)
    totals = film_totals(shared_summary(t))
    written = _write(spark, out_dir, "movie_rankings_report", {
        MAIN: rankings.detailed_ranking(film_means(totals), t.films, n),
        "top_by_avg": rankings.top_by_avg(film_means(totals), n),
        "top_by_views": rankings.top_by_views(totals, n),
    })
    return top_k(written[MAIN], [F.desc("avg_rating"), F.asc("movie_id")], None)


MOVIE_RANKINGS_REPORT_SQL = """
SELECT s.avg_rating, f.movie_id, f.title, f.genres, s.rating_sum, s.rating_count
FROM (SELECT movie_id, SUM(rating) AS rating_sum, COUNT(*) AS rating_count, SUM(rating) / COUNT(*) AS avg_rating
      FROM rating_log WHERE rating IS NOT NULL GROUP BY movie_id) s
JOIN films f ON f.movie_id = s.movie_id
ORDER BY s.avg_rating DESC, f.movie_id LIMIT 10
"""


def gender_favourites_report(
    spark: SparkSession, source: "str | Tables", gender: str = "F", n: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Catalogue films with the largest rating total among one gender; side output: the same for men."""
    t = tables(spark, source)
    summary = shared_summary(t)
    main = favourites(summary, t.films, "gender", gender, n).select(
        "movie_id", "title", "rating_sum", "rating_count", "avg_rating"
    )
    written = _write(spark, out_dir, "gender_favourites_report", {
        MAIN: main,
        "top_for_male": favourites(summary, None, "gender", "M", n).select("rating_sum", "movie_id"),
    })
    return top_k(written[MAIN], [F.desc("rating_sum"), F.asc("movie_id")], None)


GENDER_FAVOURITES_REPORT_SQL = """
SELECT r.movie_id, f.title, SUM(r.rating) AS rating_sum, COUNT(*) AS rating_count, SUM(r.rating) / COUNT(*) AS avg_rating
FROM rating_log r JOIN viewers v ON r.user_id = v.user_id JOIN films f ON r.movie_id = f.movie_id
WHERE r.rating IS NOT NULL AND v.gender = 'F'
GROUP BY r.movie_id, f.title ORDER BY rating_sum DESC, r.movie_id LIMIT 10
"""


def age_band_report(
    spark: SparkSession, source: "str | Tables", band: int = 1, n: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Catalogue films with the largest rating total in one age band; side outputs: band sizes."""
    t = tables(spark, source)
    main = favourites(shared_summary(t), t.films, "age_band", band, n).select(
        "movie_id", "title", "avg_rating", "rating_sum", "rating_count"
    )
    written = _write(spark, out_dir, "age_band_report", {
        MAIN: main,
        "band_user_count": audience.band_user_count(t.viewers, band),
        "users_per_band": audience.users_per_band(t.viewers),
    })
    return top_k(written[MAIN], [F.desc("rating_sum"), F.asc("movie_id")], None)


AGE_BAND_REPORT_SQL = f"""
SELECT r.movie_id, f.title, SUM(r.rating) / COUNT(*) AS avg_rating, SUM(r.rating) AS rating_sum, COUNT(*) AS rating_count
FROM rating_log r JOIN viewers v ON r.user_id = v.user_id JOIN films f ON r.movie_id = f.movie_id
WHERE r.rating IS NOT NULL AND ({audience.AGE_BAND_SQL.replace('age', 'v.age')}) = 1
GROUP BY r.movie_id, f.title ORDER BY rating_sum DESC, r.movie_id LIMIT 10
"""


def genre_count_report(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Catalogue films per genre, largest first."""
    t = tables(spark, source)
    written = _write(spark, out_dir, "genre_count_report", {MAIN: catalog.genre_counts(t.films)})
    return written[MAIN].orderBy(F.desc("movie_count"), F.asc("genre"))


GENRE_COUNT_REPORT_SQL = catalog.GENRE_COUNTS_SQL


def release_year_report(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Catalogue films per release year, ascending, the NULL year last."""
    t = tables(spark, source)
    written = _write(spark, out_dir, "release_year_report", {MAIN: catalog.release_year_counts(t.films)})
    return written[MAIN].orderBy(F.asc_nulls_last("release_year"))


RELEASE_YEAR_REPORT_SQL = catalog.RELEASE_YEAR_COUNTS_SQL


def year_genre_report(spark: SparkSession, source: "str | Tables", year: int = 2000, out_dir: str | None = None) -> DataFrame:
    """Genre counts among the films of one release year, by genre."""
    t = tables(spark, source)
    written = _write(spark, out_dir, "year_genre_report", {MAIN: catalog.year_genre_counts(t.films, year)})
    return written[MAIN].orderBy("genre")


YEAR_GENRE_REPORT_SQL = catalog.YEAR_GENRE_COUNTS_SQL


def occupation_genre_report(
    spark: SparkSession, source: "str | Tables", name: str = "school student", out_dir: str | None = None
) -> DataFrame:
    """Views per genre by viewers of one occupation name, largest first."""
    t = tables(spark, source)
    named = t.occupations.where(F.col("occupation_name") == name)
    views = stats.occupation_genre_views(t.ratings, t.viewers, t.films, named).orderBy(
        F.desc("view_count"), F.asc("genre")
    )
    written = _write(spark, out_dir, "occupation_genre_report", {MAIN: views})
    return written[MAIN].orderBy(F.desc("view_count"), F.asc("genre"))


OCCUPATION_GENRE_REPORT_SQL = (
    "SELECT * FROM (" + stats.GENRE_VIEWS_PER_OCCUPATION_SQL + ") WHERE occupation_name = 'school student' "
    "ORDER BY view_count DESC, genre"
)


# Each report with the outputs it writes: "main" for its returned rows, then its side outputs.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "table_sizes_report": (table_sizes_report, (MAIN, "users_with_occupation")),
    "viewing_history_report": (viewing_history_report, (MAIN, "watch_count")),
    "movie_rankings_report": (movie_rankings_report, (MAIN, "top_by_avg", "top_by_views")),
    "gender_favourites_report": (gender_favourites_report, (MAIN, "top_for_male")),
    "age_band_report": (age_band_report, (MAIN, "band_user_count", "users_per_band")),
    "genre_count_report": (genre_count_report, (MAIN,)),
    "release_year_report": (release_year_report, (MAIN,)),
    "year_genre_report": (year_genre_report, (MAIN,)),
    "occupation_genre_report": (occupation_genre_report, (MAIN,)),
}


def reports_entry(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Run all nine reports with default parameters; one row per written output with its row count.

    Every run writes every output afresh, so a rerun after a failure or a stop
    completes all outputs and returns the same rows. Row counts are read from
    the versions just written.
    """
    t = tables(spark, source)
    root = _root(spark, out_dir)
    rows = []
    for report, (run, outputs) in REPORTS.items():
        run(spark, t, out_dir=root)
        for output in outputs:
            count = storage.read_published(spark, f"{root}/{report}/{output}").count()
            rows.append((report, output, count))
    return spark.createDataFrame(rows, "report string, output string, row_count bigint")


# The reports' main results as plain queries, without writing anything.


def dataset_counts(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """One row with the row count of each of the four tables."""
    return table_counts(tables(spark, source))


def user_watch_history(spark: SparkSession, source: "str | Tables", user_id: int = 20) -> DataFrame:
    """One viewer's ratings of catalogue films with title and genres, by movie_id."""
    t = tables(spark, source)
    return audience.history_rows(t.ratings, t.films, user_id).select("movie_id", "user_id", "title", "genres").orderBy("movie_id")


def top_movies_by_avg_detail(spark: SparkSession, source: "str | Tables", n: int = 10) -> DataFrame:
    """Catalogue films with the highest mean rating, with title, genres, total and count."""
    t = tables(spark, source)
    return rankings.detailed_ranking(rankings.movie_means(t.ratings), t.films, n)


def top_movies_for_gender_detail(spark: SparkSession, source: "str | Tables", gender: str = "F", n: int = 10) -> DataFrame:
    """Catalogue films with the largest rating total among viewers of one gender, with details."""
    t = tables(spark, source)
    return rankings.segment_favourites(t.ratings, t.viewers, t.films, "gender", gender, n).select(
        "movie_id", "title", "rating_sum", "rating_count", "avg_rating"
    )


def top_movies_for_age_band(spark: SparkSession, source: "str | Tables", band: int = 1, n: int = 10) -> DataFrame:
    """Catalogue films with the largest rating total among viewers of one age band."""
    t = tables(spark, source)
    return rankings.segment_favourites(t.ratings, t.viewers, t.films, "age_band", band, n).select(
        "movie_id", "title", "avg_rating", "rating_sum", "rating_count"
    )


def movies_per_genre(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Catalogue films per genre, largest first."""
    return catalog.genre_counts(tables(spark, source).films)


def movies_per_year(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Catalogue films per release year, ascending, the NULL year last."""
    return catalog.release_year_counts(tables(spark, source).films)


def genres_in_year(spark: SparkSession, source: "str | Tables", year: int = 2000) -> DataFrame:
    """Genre counts among the films of one release year."""
    return catalog.year_genre_counts(tables(spark, source).films, year)


def genre_views_for_occupation(spark: SparkSession, source: "str | Tables", name: str = "school student") -> DataFrame:
    """Views per genre by viewers of one occupation name, largest first."""
    t = tables(spark, source)
    named = t.occupations.where(F.col("occupation_name") == name)
    return stats.occupation_genre_views(t.ratings, t.viewers, t.films, named).orderBy(F.desc("view_count"), F.asc("genre"))


def _count_sql(report: str, output: str, query: str) -> str:
    return f"SELECT '{report}' AS report, '{output}' AS output, CAST((SELECT COUNT(*) FROM ({query})) AS BIGINT) AS row_count"


REPORTS_ENTRY_SQL = "\nUNION ALL\n".join([
    _count_sql("table_sizes_report", MAIN, TABLE_COUNTS_SQL),
    _count_sql("table_sizes_report", "users_with_occupation", audience.USERS_WITH_OCCUPATION_SQL),
    _count_sql("viewing_history_report", MAIN, VIEWING_HISTORY_REPORT_SQL),
    _count_sql("viewing_history_report", "watch_count", "SELECT 1"),
    _count_sql("movie_rankings_report", MAIN, MOVIE_RANKINGS_REPORT_SQL),
    _count_sql("movie_rankings_report", "top_by_avg", rankings.TOP_MOVIES_BY_AVG_SQL),
    _count_sql("movie_rankings_report", "top_by_views", rankings.TOP_MOVIES_BY_VIEWS_SQL),
    _count_sql("gender_favourites_report", MAIN, GENDER_FAVOURITES_REPORT_SQL),
    _count_sql("gender_favourites_report", "top_for_male", rankings.TOP_MOVIES_FOR_GENDER_SQL),
    _count_sql("age_band_report", MAIN, AGE_BAND_REPORT_SQL),
    _count_sql("age_band_report", "band_user_count", "SELECT 1"),
    _count_sql("age_band_report", "users_per_band", audience.USERS_PER_AGE_BAND_SQL),
    _count_sql("genre_count_report", MAIN, GENRE_COUNT_REPORT_SQL),
    _count_sql("release_year_report", MAIN, RELEASE_YEAR_REPORT_SQL),
    _count_sql("year_genre_report", MAIN, YEAR_GENRE_REPORT_SQL),
    _count_sql("occupation_genre_report", MAIN, OCCUPATION_GENRE_REPORT_SQL),
])
