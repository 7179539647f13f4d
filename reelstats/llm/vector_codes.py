"""Compressing embeddings to short codes: one byte per part of the vector.

A vector is cut into equal parts, and each part is stored as the number of the
nearest entry of that part's codebook. Codebooks start from the vectors with the
smallest ids and move to the mean of what they stand for, in exact integers.

The nearest entry is found with a geometric near-neighbour access tree. Each tree
node holds a few split points; the other entries hang below the nearest of these,
together with the range of their distances to every split point. By the triangle
inequality, a subtree whose range lies out of reach of the best distance so far
cannot hold a nearer entry, nor an equally near one, and is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import materialize, prepare_workers, read_table, small_side
from reelstats.llm.vectors import matrix, usable

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SPLITS = 8
STEPS = 256
#: Scaled components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def squared_distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``points`` to the point ``to``."""
    apart = points - to
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class TreeNode:
    """Split points by their entry numbers, and per subtree the least and largest distance to each of them."""

    splits: np.ndarray
    subtrees: list[tuple["TreeNode", np.ndarray, np.ndarray]]


def build_tree(entries: np.ndarray, among: np.ndarray | None = None) -> TreeNode:
    """The tree over the rows of ``entries`` whose numbers are in ``among`` (default: all)."""
    among = np.arange(len(entries)) if among is None else among
    if len(among) <= SPLITS:
        return TreeNode(among, [])
    # Split points far apart: each is the entry farthest from those chosen before.
    chosen, distances = [0], [squared_distances(entries[among], entries[among[0]])]
    while len(chosen) < SPLITS:
        reach = np.min(distances, axis=0)
        reach[chosen] = -1
        chosen.append(int(reach.argmax()))
        distances.append(squared_distances(entries[among], entries[among[chosen[-1]]]))
    distances, rest = np.sqrt(np.array(distances, float)), np.setdiff1d(np.arange(len(among)), chosen)
    nearest = distances[:, rest].argmin(axis=0)
    subtrees = []
    for i in range(SPLITS):
        below = rest[nearest == i]
        if len(below):
            held = distances[:, below]
            subtrees.append((build_tree(entries, among[below]), held.min(axis=1), held.max(axis=1)))
    return TreeNode(among[chosen], subtrees)


def nearest_entries(tree: TreeNode, entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each point, ties to the lower number, and the squared distance."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    number = np.full(len(points), len(entries))

    def visit(node: TreeNode, rows: np.ndarray) -> None:
        to_splits = np.empty((len(node.splits), len(rows)))
        for i, entry in enumerate(node.splits):
            squared = squared_distances(points[rows], entries[entry])
            nearer = (squared < best[rows]) | ((squared == best[rows]) & (entry < number[rows]))
            best[rows[nearer]], number[rows[nearer]] = squared[nearer], entry
            to_splits[i] = np.sqrt(squared)
        for subtree, least, most in node.subtrees:
            radius = np.sqrt(best[rows])
            # Roots are rounded, so a subtree goes only when it is out of reach by more than the rounding.
            slack = 1e-9 * (1 + to_splits + radius)
            beyond = (to_splits - radius > most[:, None] + slack) | (to_splits + radius < least[:, None] - slack)
            left = rows[~beyond.any(axis=0)]
            if len(left):
                visit(subtree, left)

    visit(tree, np.arange(len(points)))
    return number, best


class Encoder:
    """Assigns vectors to the entries of ``codebooks``, an integer array (parts, entries, components)."""

    def __init__(self, codebooks: np.ndarray):
        self.codebooks = codebooks
        self.trees = [build_tree(entries) for entries in codebooks]

    def parts(self, column: pa.Array) -> np.ndarray:
        """The vectors of a batch as an array (parts, vectors, components), missing components zero."""
        count, _, width = self.codebooks.shape
        given = matrix(column).astype(np.int64)
        padded = np.zeros((len(given), count * width), np.int64)
        padded[:, :given.shape[1]] = given
        return padded.reshape(len(given), count, width).transpose(1, 0, 2)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances, both (parts, vectors)."""
        found = [nearest_entries(tree, entries, points) for tree, entries, points in zip(self.trees, self.codebooks, parts)]
        return np.array([n for n, _ in found]), np.array([d for _, d in found])


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, scaled): floor(256 * x) of every component x of the usable vectors."""
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))
    return vectors.where(usable("embedding")).select("vec_id", "label", scaled.alias("scaled"))


def refined(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` with every used entry moved to the rounded-down mean of the parts nearest to it."""
    shape = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums, counts = Encoder(codebooks), np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            parts = encoder.parts(batch.column(0))
            for part, numbers in enumerate(encoder.assign(parts)[0]):
                np.add.at(sums[part], numbers, parts[part])
                counts[part] += np.bincount(numbers, minlength=shape[1])
        cells = np.flatnonzero(counts)
        columns = [pa.array(cells), pa.array(counts.ravel()[cells]), pa.array(sums.reshape(-1, shape[2])[cells].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cell", "n", "sums"])

    per_task = rows.select("scaled").mapInArrow(totals, "cell long, n long, sums array<long>")
    moved = codebooks.reshape(-1, shape[2]).copy()
    summed = per_task.groupBy("cell").agg(F.sum("n").alias("n"), *(F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(shape[2])))
    for row in summed.collect():  # one row per codebook entry at most
        moved[row["cell"]] = [row[f"s{i}"] // row["n"] for i in range(shape[2])]
    return moved.reshape(shape)


def learn_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts, entries, components) of :func:`scaled_vectors`, learnt from all of them.

    They start as the vectors with the smallest vec_ids, fewer if the table is smaller.
    """
    first = [row["scaled"] for row in rows.orderBy(F.asc_nulls_last("vec_id"), "scaled").limit(entries).collect()]
    width = -(-(rows.agg(F.max(F.size("scaled"))).first()[0] or 0) // parts)
    codebooks = np.zeros((len(first), parts * width), np.int64)
    for entry, vector in zip(codebooks, first):
        entry[:len(vector)] = vector
    codebooks = codebooks.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        codebooks = refined(rows, codebooks)
    return codebooks


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): one byte per part, and the squared distance to what the code stands for."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(codebooks)
        for batch in batches:
            if batch.num_rows:
                numbers, squared = encoder.assign(encoder.parts(batch["scaled"]))
                code = pa.array([row.tobytes() for row in numbers.T.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], code, pa.array(squared.sum(axis=0))], ["vec_id", "label", "code", "error"])

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return rows.mapInArrow(codes, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label), as :func:`encode` returns them, and their codebooks.

    Vectors that are NULL or empty, or hold a NULL or non-finite component, are left
    out. Every other row gets a code, repeated vec_ids and a NULL vec_id included.
    Shorter vectors count as ending in zeros. At most 256 ``entries``.
    """
    prepare_workers(vectors.sparkSession)
    rows = materialize(scaled_vectors(vectors), "scaled-vectors")
    codebooks = learn_codebooks(rows, parts, entries, rounds)
    return encode(rows, codebooks), codebooks


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of the whole ``embeddings`` table, errors also per label, and a digest of the codebooks."""
    codes, codebooks = compress(read_table(spark, folder, "embeddings"))
    codes = materialize(codes, "vector-codes")
    per_label = materialize(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(small_side(per_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
