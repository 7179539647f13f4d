"""Exact top-k search by inner product over vectors stored dimension by dimension.

Components are turned into whole numbers, floor(256 * x), so scores are exact. A
search task holds one block of queries and one block of candidates. Candidates are
laid out vertically: all values of one dimension lie next to each other. For each
query the scores grow block of dimensions by block of dimensions. What the missing
dimensions can still add or take away is bounded by the remaining mass (the norm of
the rest of the query times that of the rest of the candidate), so after every block
the candidates that can no longer reach the k best are dropped and the survivors
are packed together for the next one. No candidate is dropped unless that is proven.

Both sides are cut into blocks of bounded size that meet in a grid of tasks, and
only the k best of each task are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstats.llm.common import materialize, prepare_workers, read_table
from reelstats.llm.vectors import matrix, one_row_per_id, usable

TOP = 5
QUERY_STEP = 50
DIMENSIONS_AT_ONCE = 16
CANDIDATE_ROWS = 8192
QUERY_ROWS = 8192
SCHEMA = "query_id long, vec_id long, score long"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(256 * x) per component; scores of such vectors must fit in 64 bits."""
    return np.floor(256.0 * vectors).astype(np.int64)


def _tails(values: np.ndarray, axis: int, edges: range) -> np.ndarray:
    """Norms of what lies behind each edge along the dimension axis, rounded up."""
    squares = np.moveaxis(values.astype(np.float64) ** 2, axis, 0)
    behind = np.array([squares[edge:].sum(axis=0) for edge in edges])
    return np.sqrt(behind) * (1 + 1e-9)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, top: int):
    """Arrays (query_id, vec_id, score) of the ``top`` best scores per query, ties to the smaller vec_id."""
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    columns = np.ascontiguousarray(np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).T)
    edges = range(DIMENSIONS_AT_ONCE, width + DIMENSIONS_AT_ONCE, DIMENSIONS_AT_ONCE)
    query_tails, column_tails = _tails(queries, 1, edges), _tails(columns, 0, edges)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q, (query_id, query) in enumerate(zip(query_ids, queries)):
        alive = np.flatnonzero(ids != query_id)
        scores = np.zeros(len(alive), np.int64)
        for block, edge in enumerate(edges):
            part = slice(edge - DIMENSIONS_AT_ONCE, edge)
            scores = scores + query[part] @ columns[part, alive]
            if len(alive) > top:
                slack = query_tails[block, q] * column_tails[block, alive]
                floor = np.partition(scores - slack, len(alive) - top)[len(alive) - top]
                stay = scores + slack >= floor - 1
                alive, scores = alive[stay], scores[stay]
        order = np.lexsort((ids[alive], -scores))[:top]
        found.append((np.full(len(order), query_id), ids[alive][order], scores[order]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def top_k(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` candidates with the largest integer inner product.

    Both inputs have vec_id and embedding. A query is never its own match. Fewer
    rows come back where there are fewer candidates. Vectors that are NULL, empty or
    hold a NULL or non-finite component take no part; of a repeated vec_id the
    smallest vector counts; shorter vectors are filled up with zeros.
    """
    prepare_workers(candidates.sparkSession)
    asked = materialize(one_row_per_id(queries.where(usable("embedding"))), "queries")
    stored = materialize(one_row_per_id(candidates.where(usable("embedding"))), "candidates")
    query_blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    candidate_blocks = max(1, math.ceil(stored.count() / CANDIDATE_ROWS))

    def cell(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [(t.column("vec_id").to_numpy(), whole_numbers(matrix(t.column("embedding")))) for t in (left, right)]
        found = best_matches(*sides[0], *sides[1], top) if left.num_rows and right.num_rows else ([], [], [])
        return pa.table({name: pa.array(side, pa.int64()) for name, side in zip(("query_id", "vec_id", "score"), found)})

    keys = ("query_block", "candidate_block")
    partial = (
        cell(asked, keys[0], query_blocks, keys[1], candidate_blocks).groupBy(*keys)
        .cogroup(cell(stored, keys[1], candidate_blocks, keys[0], query_blocks).groupBy(*keys))
        .applyInArrow(search, SCHEMA)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every vector whose vec_id is a multiple of 50."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_k(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
