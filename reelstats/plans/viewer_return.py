"""Which viewers will rate again within a week, learnt from how past weeks went on.

The log is reduced to the active weeks of each viewer, counted back from a cut-off.
What happened in a week is then predicted from the weeks before it: the last
``TRAINING_WEEKS`` weeks teach the model, and the same measures as of the cut-off
give the prediction. No row after the cut-off is used.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.relations import known_viewers
from reelstats.sources import storage
from reelstats.sources.tables import Tables, tables

WEEK_SECONDS = 604800
TRAINING_WEEKS = 8
MEASURES = ["last_week", "last_month", "last_quarter", "ever", "idle_weeks", "active_share"]


def active_weeks(ratings: DataFrame, cut_off: int) -> DataFrame:
    """(user_id, week, n): rows per viewer and week, week 0 being the one that ends with ``cut_off``."""
    week = F.floor((F.lit(cut_off) - F.col("rating_ts")) / WEEK_SECONDS)
    return ratings.where(F.col("rating_ts") <= cut_off).groupBy("user_id", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))


def measures_before(weeks: DataFrame, skipped: list[int]) -> DataFrame:
    """Measures of each viewer as of the end of week ``skipped``, for each of these weeks in which they are known.

    ``returned`` tells whether the viewer has rows in the following week, which does not exist for week 0.
    """
    def state(start: int) -> F.Column:
        def rows(length: int | None = None) -> F.Column:
            inside = (F.col("week") >= start) & (F.lit(True) if length is None else F.col("week") < start + length)
            return F.log1p(F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)))

        seen = F.when(F.col("week") >= start, F.col("week") - start)
        return F.struct(
            F.lit(start).alias("week"), rows(1).alias("last_week"), rows(4).alias("last_month"), rows(13).alias("last_quarter"), rows().alias("ever"),
            F.log1p(F.min(seen)).alias("idle_weeks"), (F.count(seen) / (F.max(seen) + 1)).alias("active_share"),
            F.max((F.col("week") == start - 1).cast("double")).alias("returned"))

    states = weeks.groupBy("user_id").agg(F.array(*(state(w) for w in skipped)).alias("states"))
    return states.select("user_id", F.explode("states").alias("state")).select("user_id", "state.*").where("idle_weeks is not null")


def fit_return_model(weeks: DataFrame) -> PipelineModel:
    """A logistic model of ``returned``, learnt from the last ``TRAINING_WEEKS`` weeks."""
    past = measures_before(weeks, list(range(1, TRAINING_WEEKS + 1))).select(*MEASURES, "returned", F.lit(1.0).alias("weight"))
    # One viewer of each kind at a small weight, so that a log of a few days can be fitted too.
    either = weeks.sparkSession.createDataFrame([(*[0.0] * len(MEASURES), float(kind), 0.01) for kind in (0, 1)], past.schema)
    assembler = VectorAssembler(inputCols=MEASURES, outputCol="features")
    rows = assembler.transform(past.unionByName(either))
    model = LogisticRegression(labelCol="returned", weightCol="weight", regParam=1e-4).fit(rows)
    return PipelineModel([assembler, model])


def return_probabilities(model: PipelineModel, weeks: DataFrame) -> DataFrame:
    """(user_id, return_probability) of every viewer with an active week."""
    return model.transform(measures_before(weeks, [0])).select("user_id", F.get(vector_to_array("probability"), F.lit(1)).alias("return_probability"))


def latest_return_model(spark: SparkSession, target: str) -> PipelineModel:
    """The newest model below ``target``, the ``out_dir`` of :func:`viewer_return_model`; nothing is learnt anew."""
    version = storage.latest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no complete model under {target}")
    return PipelineModel.load(f"{version}/model")


def viewer_return_model(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Probability that each known viewer rates again in the week after the cut-off, a week before the log ends.

    The fitted model is saved below ``out_dir``.
    """
    t = tables(spark, source)
    ratings = known_viewers(t.ratings.where("rating_ts is not null").select("user_id", "rating_ts"), t.viewers)
    last = ratings.agg(F.max("rating_ts")).first()[0]
    if last is None:
        return spark.createDataFrame([], "user_id bigint, return_probability double")
    storage.checkpoint_root(spark)
    weeks = active_weeks(ratings, last - WEEK_SECONDS).checkpoint()
    model = fit_return_model(weeks)
    target = storage.new_version((out_dir or storage.shared_path(spark, "viewer_return_model")).rstrip("/"))
    model.save(f"{target}/model")
    storage.mark_complete(spark, target)
    return return_probabilities(model, weeks)
