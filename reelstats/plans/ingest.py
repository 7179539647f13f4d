"""Loading the raw text delivery: line counts, typed records and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import dat_text, storage
from reelstats.sources.tables import Tables, tables

# DuckDB forms of the parsing rules, for the SQL statements below.
_CLEAN = "CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END"
_INT = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _field(i: int) -> str:
    return f"string_split(clean, '::')[{i + 1}]"


def _int_ok(i: int, sql_type: str, is_id: bool) -> str:
    value = f"TRY_CAST(CASE WHEN regexp_matches({_field(i)}, {_INT}) THEN {_field(i)} END AS {sql_type})"
    if is_id:
        return f"({value} IS NOT NULL)"
    return f"({_field(i)} = '' OR {value} IS NOT NULL)"


def _typed_sql(i: int, sql_type: str) -> str:
    pattern = _INT if sql_type in ("BIGINT", "INTEGER") else _DEC
    return f"TRY_CAST(CASE WHEN regexp_matches({_field(i)}, {pattern}) THEN {_field(i)} END AS {sql_type})"


def _dec_ok(i: int) -> str:
    return f"({_field(i)} = '' OR {_typed_sql(i, 'DOUBLE')} IS NOT NULL)"


_OK_SQL = {
    "ratings": " AND ".join([_int_ok(0, "BIGINT", True), _int_ok(1, "BIGINT", True), _dec_ok(2), _int_ok(3, "BIGINT", False)]),
    "users": " AND ".join([_int_ok(0, "BIGINT", True), _int_ok(2, "INTEGER", False), _int_ok(3, "INTEGER", False)]),
    "movies": _int_ok(0, "BIGINT", True),
    "occupations": _int_ok(0, "INTEGER", True),
}

CLASSIFIED_SQL = f"""
WITH c AS (
  SELECT file_name, line_no, line, {_CLEAN} AS clean,
         CASE WHEN starts_with(file_name, 'ratings/') THEN 'ratings' WHEN starts_with(file_name, 'users/') THEN 'users'
              WHEN starts_with(file_name, 'movies/') THEN 'movies' WHEN file_name = 'occupations.dat' THEN 'occupations' END AS kind
  FROM dat_lines
), s AS (
  SELECT *, regexp_matches(clean, '^[ \\t\\r]*$') AS blank, len(string_split(clean, '::')) AS n,
         CASE kind WHEN 'ratings' THEN 4 WHEN 'users' THEN 5 WHEN 'movies' THEN 3 WHEN 'occupations' THEN 2 END AS expected,
         CASE kind WHEN 'ratings' THEN {_OK_SQL['ratings']} WHEN 'users' THEN {_OK_SQL['users']}
                   WHEN 'movies' THEN {_OK_SQL['movies']} WHEN 'occupations' THEN {_OK_SQL['occupations']} END AS numbers_ok
  FROM c
)
SELECT *, CASE WHEN blank THEN NULL WHEN kind IS NULL THEN 'unknown_file' WHEN n <> expected THEN 'field_count'
               WHEN NOT numbers_ok THEN 'bad_number' END AS reason
FROM s
"""


def dat_file_line_counts(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Physical lines per delivered file, with blank lines and lines ending in a carriage return."""
    lines = tables(spark, source).dat_lines
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("line").rlike(dat_text.BLANK_PATTERN)).alias("blank_count"),
        F.count_if(F.col("line").endswith("\r")).alias("cr_count"),
    )


DAT_FILE_LINE_COUNTS_SQL = r"""
SELECT file_name, COUNT(*) AS line_count,
       COUNT(*) FILTER (WHERE regexp_matches(line, '^[ \t\r]*$')) AS blank_count,
       COUNT(*) FILTER (WHERE suffix(line, chr(13))) AS cr_count
FROM dat_lines GROUP BY file_name
"""


def _classified(spark: SparkSession, source: "str | Tables", kind: str | None = None) -> DataFrame:
    return dat_text.classify(tables(spark, source).dat_lines, kind)


def parse_rating_lines(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Typed rating records of the delivered ratings files; blank and malformed lines left out."""
    return dat_text.parse_records(tables(spark, source).dat_lines, "ratings")


PARSE_RATING_LINES_SQL = f"""
SELECT file_name, line_no, {_typed_sql(0, 'BIGINT')} AS user_id, {_typed_sql(1, 'BIGINT')} AS movie_id,
       {_typed_sql(2, 'DOUBLE')} AS rating, {_typed_sql(3, 'BIGINT')} AS rating_ts
FROM ({CLASSIFIED_SQL}) WHERE kind = 'ratings' AND NOT blank AND reason IS NULL
"""


def parse_user_lines(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Typed user records of the delivered users files; blank and malformed lines left out."""
    return dat_text.parse_records(tables(spark, source).dat_lines, "users")


PARSE_USER_LINES_SQL = f"""
SELECT file_name, line_no, {_typed_sql(0, 'BIGINT')} AS user_id, NULLIF({_field(1)}, '') AS gender,
       {_typed_sql(2, 'INTEGER')} AS age, {_typed_sql(3, 'INTEGER')} AS occupation_id, NULLIF({_field(4)}, '') AS zip_code
FROM ({CLASSIFIED_SQL}) WHERE kind = 'users' AND NOT blank AND reason IS NULL
"""


def parse_movie_lines(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Typed movie records of the delivered movies files; blank and malformed lines left out."""
    return dat_text.parse_records(tables(spark, source).dat_lines, "movies")


PARSE_MOVIE_LINES_SQL = f"""
SELECT file_name, line_no, {_typed_sql(0, 'BIGINT')} AS movie_id, NULLIF({_field(1)}, '') AS title,
       NULLIF({_field(2)}, '') AS genres
FROM ({CLASSIFIED_SQL}) WHERE kind = 'movies' AND NOT blank AND reason IS NULL
"""


def parse_occupation_lines(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Typed occupation records of the delivered occupations file."""
    return dat_text.parse_records(tables(spark, source).dat_lines, "occupations", with_file=False)


PARSE_OCCUPATION_LINES_SQL = f"""
SELECT line_no, {_typed_sql(0, 'INTEGER')} AS occupation_id, NULLIF({_field(1)}, '') AS occupation_name
FROM ({CLASSIFIED_SQL}) WHERE kind = 'occupations' AND NOT blank AND reason IS NULL
"""


def quarantine_malformed_lines(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Every malformed line of the delivery with the reason it was rejected."""
    return dat_text.quarantine(_classified(spark, source))


QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: kind and counts of lines, blank lines, records and malformed lines."""
    return classified.groupBy("file_name").agg(
        F.first("kind").alias("kind"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("status") == "blank").alias("blank_count"),
        F.count_if(F.col("status") == "record").alias("record_count"),
        F.count_if(F.col("status") == "malformed").alias("malformed_count"),
    )


def ingest_dat_files(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Load the delivery into typed tables plus a quarantine table, and report counts per file.

    Writes ``ratings``, ``users``, ``movies`` and ``occupations`` (each row keeps
    its ``file_name`` and ``line_no``) and ``quarantine`` under ``out_dir``, each as
    a new complete version, so a rerun over the same files leaves every table's
    current content unchanged. The classified lines are written once as a
    staging table and every output reads that table, so the text is parsed once.
    """
    root = out_dir or storage.shared_path(spark, "ingest")
    staged = storage.publish_and_read(_classified(spark, source), f"{root}/_classified")
    for kind in dat_text.LAYOUTS:
        storage.publish(dat_text.records(staged, kind), f"{root}/{kind}")
    storage.publish(dat_text.quarantine(staged), f"{root}/quarantine")
    return file_summary(staged)


INGEST_DAT_FILES_SQL = f"""
SELECT file_name, MAX(kind) AS kind, COUNT(*) AS line_count, COUNT(*) FILTER (WHERE blank) AS blank_count,
       COUNT(*) FILTER (WHERE NOT blank AND reason IS NULL) AS record_count,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS malformed_count
FROM ({CLASSIFIED_SQL}) GROUP BY file_name
"""
