"""The stored tables written back as raw ``::`` text files, one folder per kind of file.

Every export is a new complete version below its folder, as with any other output, so
a rerun replaces what readers see. A row that could not be read back from its line is
left out and kept in the version's ``withheld`` table with the reason.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import storage
from reelstats.sources.dat_text import LAYOUTS
from reelstats.sources.tables import Tables, tables

TABLE_OF_KIND = {"ratings": "rating_log", "users": "viewers", "movies": "films", "occupations": "occupation_codes"}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _written_out(text: Column) -> Column:
    """The digits of a double that is written with an exponent or decimal places, such as ``1.5E-5``."""
    parts = F.struct(
        F.split_part(F.substring_index(text, "E", 1), F.lit("."), F.lit(1)).alias("whole"),
        F.split_part(F.substring_index(text, "E", 1), F.lit("."), F.lit(2)).alias("places"),
        F.coalesce(F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int"), F.lit(0)).alias("exponent"))

    def moved(p: Column) -> Column:
        """The digits with the number of those before the point."""
        return F.struct(F.concat(p["whole"], p["places"]).alias("digits"), (F.length(p["whole"]) + p["exponent"]).alias("point"))

    def joined(p: Column) -> Column:
        digits, point = p["digits"], p["point"]
        before = F.when(point <= 0, "0").otherwise(F.rpad(F.substr(digits, F.lit(1), point), point, F.lit("0")))
        after = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(F.substr(digits, point + 1))
        return F.regexp_replace(F.concat(before, F.lit("."), after), "[.]?0*$", "")

    return _with(_with(parts, moved), joined)


def plain_number(number: "str | Column") -> Column:
    """A finite double in decimal digits, without exponent and superfluous zeros: ``4``, ``3.5``, ``0.00001``."""
    number = F.col(number) if isinstance(number, str) else number
    whole = F.abs(number) < 1e15
    digits = F.when(whole & (number % 1 == 0), F.abs(number).cast("bigint").cast("string")).otherwise(
        _written_out(F.abs(number).cast("string")))
    return F.concat(F.when(number < 0, "-").otherwise(""), digits)


def text_lines(table: DataFrame, kind: str) -> DataFrame:
    """(line, reason): every row of the table as a line of ``kind``, with the reason if it cannot be read back."""
    finite, fields = F.lit(True), []
    for name, spark_type in LAYOUTS[kind]:
        text = F.col(name).cast("string")
        if spark_type == "double":
            finite = finite & F.coalesce(F.abs(name) < float("inf"), F.col(name).isNull())  # NaN is above infinity
            text = plain_number(name)
        fields.append(F.coalesce(text, F.lit("")))
    # As a generated row, the fields are computed once and not again for every condition on the line.
    rows = table.select(F.inline(F.array(F.struct(F.array(*fields).alias("fields"), finite.alias("finite"))))).withColumn(
        "line", F.array_join("fields", "::"))
    reason = F.when(~F.col("finite"), "not_finite").when(F.col("line").rlike("[\n\r]"), "line_break").when(
        F.split("line", "::", -1) != F.col("fields"), "separator")
    return rows.select("line", reason.alias("reason"))


def write_text_files(t: Tables, out_dir: str) -> str:
    """Write all four kinds below a new version of ``out_dir``; returns its folder."""
    version = storage.new_version(out_dir)
    for kind, name in TABLE_OF_KIND.items():
        lines = text_lines(t.table(name), kind)
        lines.where("reason is null").select("line").write.option("lineSep", "\n").text(f"{version}/{kind}")
        lines.where("reason is not null").write.parquet(f"{version}/withheld/kind={kind}")
    storage.mark_complete(t.spark, version)
    return version


def withheld_rows(spark: SparkSession, version: str) -> DataFrame:
    """(line, reason, kind) of the rows that an export left out."""
    return spark.read.schema("line string, reason string, kind string").parquet(f"{version}/withheld")


def export_text_files(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Write ratings, users, movies and occupations as text files; returns (kind, line) as read from them."""
    version = write_text_files(tables(spark, source), out_dir or storage.shared_path(spark, "text-files"))
    written = (spark.read.option("lineSep", "\n").text(f"{version}/{kind}").select(F.lit(kind).alias("kind"), F.col("value").alias("line"))
               for kind in TABLE_OF_KIND)
    return reduce(DataFrame.unionByName, written)


EXPORT_TEXT_FILES_SQL = """
WITH rows AS (
  SELECT 'ratings' AS kind, [user_id::VARCHAR, movie_id::VARCHAR, regexp_replace(rating::VARCHAR, '\\.0$', ''), rating_ts::VARCHAR] AS f
  FROM rating_log WHERE rating IS NULL OR isfinite(rating)
  UNION ALL SELECT 'users', [user_id::VARCHAR, gender, age::VARCHAR, occupation_id::VARCHAR, zip_code] FROM viewers
  UNION ALL SELECT 'movies', [movie_id::VARCHAR, title, genres] FROM films
  UNION ALL SELECT 'occupations', [occupation_id::VARCHAR, occupation_name] FROM occupation_codes
), texts AS (SELECT kind, list_transform(f, lambda x: coalesce(x, '')) AS f FROM rows)
SELECT kind, array_to_string(f, '::') AS line FROM texts
WHERE string_split(array_to_string(f, '::'), '::') = f AND NOT regexp_matches(array_to_string(f, '::'), '[\\n\\r]')
"""
