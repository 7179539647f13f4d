"""Declared column types of the input tables and of the typed tables built from text."""

from pyspark.sql import types as T

RATING_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rating_ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

VIEWERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation_id", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
    ]
)

FILMS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

OCCUPATION_CODES = T.StructType(
    [
        T.StructField("occupation_id", T.IntegerType()),
        T.StructField("occupation_name", T.StringType()),
    ]
)

DAT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "rating_log": RATING_LOG,
    "viewers": VIEWERS,
    "films": FILMS,
    "occupation_codes": OCCUPATION_CODES,
    "dat_lines": DAT_LINES,
}
