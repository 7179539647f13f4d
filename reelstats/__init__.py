"""Movie-rating analytics on Spark DataFrames.

The library reads a star-rating log, the viewers who gave the ratings, the film
catalogue, the occupation code list and the raw ``::`` text delivery, and answers
questions about them with Spark's own DataFrame operators: rankings, audience
segments, catalogue counts, activity over time, data-quality checks, parsing of the
raw files, streaming counters, approximate sketches and recommendation models.

Every analysis is a function ``name(spark, source, **params)`` returning a lazy
DataFrame, where ``source`` is a folder holding the tables as Parquet or a
:class:`reelstats.sources.tables.Tables` bundle.
"""

from reelstats.sources.tables import Tables, tables

__all__ = ["Tables", "tables"]
