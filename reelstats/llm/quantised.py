"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Index: principal directions of a bounded sample, then a rotation learned by
iterative quantisation (alternately fixing the signs and solving for the rotation
that brings the projections closest to them), which spreads the variance evenly so
that the binary codes are balanced. Every vector gets a code of up to 64 bits.

Retrieval: hash tables over substrings of the code. The more vectors there are, the
longer the substrings, so that buckets grow in number and not in size; and the longer
the substrings, the more tables, over further choices of bits. Their number is fitted
to pairs made from the sample that are just similar enough: nearly all of these
must share a substring. Each pair found this way is ranked by the cosine of its original
vectors in double precision, and counted in the first table it shares only.

Equal vectors are merged before and counted with their weight. Buckets beyond
``BLOCK_ROWS`` are cut into blocks whose pairs are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import in_bounded_groups, materialize, prepare_workers, read_table, small_side, sorted_groups
from reelstats.llm.components import connected_components
from reelstats.llm.vectors import matrix, one_row_per_id, usable

SAMPLE_VECTORS = 20_000
ROUNDS = 50
MIN_TABLES = 8
MAX_TABLES = 64
MIN_TABLE_BITS = 8
#: Substrings are long enough for this many vectors in a bucket on average.
BUCKET_VECTORS = 32
#: Share of the pairs made for fitting that may meet in no table.
MISSED_PAIRS = 0.002
MIN_COSINE = 0.98
BLOCK_ROWS = 1024


def learn_rotation(sample: np.ndarray, rounds: int = ROUNDS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) of unit vectors: the signs of ``(x - mean) @ projection`` are the code bits."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    bits = min(64, centred.shape[1])
    _, directions = np.linalg.eigh(centred.T @ centred)
    directions = directions[:, ::-1][:, :bits]
    projected = centred @ directions
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))
    for _ in range(rounds):
        signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(signs.T @ projected)
        rotation = (left @ right).T
    return mean, directions @ rotation


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(scale > 0, scale, 1)
    lengths = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return vectors / np.where(lengths > 0, lengths, 1)


def code_bits(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The binary code of each vector, as a boolean matrix."""
    width = len(mean)
    vectors = np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]
    return (unit_rows(vectors) - mean) @ projection >= 0


def choose_tables(sample: np.ndarray, mean: np.ndarray, projection: np.ndarray, vectors: int,
                  min_cosine: float = MIN_COSINE) -> list[np.ndarray]:
    """The bits that each hash table looks at, for an index of ``vectors`` vectors; ``sample`` holds unit vectors."""
    bits = projection.shape[1]
    width = max(MIN_TABLE_BITS, int(np.ceil(np.log2(max(1, vectors / BUCKET_VECTORS)))))
    width = min(width, max(1, bits // 2))
    draw = np.random.default_rng(0)
    aside = draw.normal(size=sample.shape)
    aside = unit_rows(aside - (aside * sample).sum(axis=1, keepdims=True) * sample)
    similar = min_cosine * sample + np.sqrt(1 - min_cosine ** 2) * aside
    differ = code_bits(sample, mean, projection) != code_bits(similar, mean, projection)
    missed, tables, order = np.ones(len(sample), bool), [], np.arange(bits)
    while len(tables) < MIN_TABLES or (missed.mean() > MISSED_PAIRS and len(tables) < MAX_TABLES):
        for at in range(0, bits - width + 1, width):
            tables.append(order[at:at + width])
            missed &= differ[:, tables[-1]].any(axis=1)
        order = draw.permutation(bits)
    return tables


def code_parts(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """The substrings of each vector's code as whole numbers, one column per table."""
    bits = code_bits(vectors, mean, projection)
    return np.stack([bits[:, part] @ (1 << np.arange(len(part))) for part in tables], axis=1).astype(np.int64)


def _components(linked: np.ndarray) -> np.ndarray:
    """The smallest position that links reach from each position of a boolean matrix."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def near_pairs(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per class and bucket with links: (class_id, reached, links); reached connects the linked classes.

    ``classes`` has class_id, label, embedding and copies, each label and vector once.
    ``links`` adds up the copies of the classes linked to this one.
    """
    spark = classes.sparkSession
    prepare_workers(spark)
    size = classes.count()
    share = SAMPLE_VECTORS / max(1, size)
    sampled = classes.where(F.pmod(F.xxhash64("class_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    sample = sampled.select("embedding").toArrow()
    if not sample.num_rows:
        sample = classes.select("embedding").limit(SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "class_id long, reached long, links long")
    units = unit_rows(matrix(sample.column(0)))
    mean, projection = learn_rotation(units)
    tables = choose_tables(units, mean, projection, size, min_cosine)

    def encode(batches):
        for batch in batches:
            parts = code_parts(matrix(batch.column(batch.schema.get_field_index("embedding"))), mean, projection, tables)
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1) * len(tables), pa.int32()), pa.array(parts.ravel()))
            yield batch.append_column("code", column)

    fields = "class_id long, label int, embedding array<{}>, copies long, code array<long>".format(
        classes.schema["embedding"].dataType.elementType.simpleString())
    coded = classes.select("class_id", F.col("label").cast("int"), "embedding", "copies").mapInArrow(encode, fields)
    rows = coded.select("*", F.posexplode("code").alias("table", "part")).withColumn(
        "bucket", F.xxhash64("label", "table", "part")).drop("part")

    def link(batches):
        for chunk, offsets in sorted_groups(batches, "group_key"):
            busy = np.flatnonzero(np.diff(offsets) > 1)
            if not len(busy):
                continue
            ids, labels, table, copies, block = (
                chunk.column(c).to_numpy() for c in ("class_id", "label", "table", "copies", "block"))
            crossing = chunk.column("crossing").to_numpy()
            units, codes = unit_rows(matrix(chunk.column("embedding"))), matrix(chunk.column("code")).astype(np.int64)
            found = []
            for at in busy:
                g = slice(offsets[at], offsets[at + 1])
                t = table[g][0]
                linked = units[g] @ units[g].T >= min_cosine
                linked &= (labels[g][:, None] == labels[g]) & (table[g][:, None] == table[g]) & (ids[g][:, None] != ids[g])
                linked &= codes[g][:, None, t] == codes[g][None, :, t]
                for earlier in range(t):
                    linked &= codes[g][:, None, earlier] != codes[g][None, :, earlier]
                if crossing[g].any():
                    linked &= block[g][:, None] != block[g]
                some = linked.any(axis=1)
                if some.any():
                    own = ids[g]
                    found.append((own[some], own[_components(linked)][some], (linked @ copies[g])[some]))
            if found:
                columns = [pa.array(np.concatenate(side), pa.int64()) for side in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=["class_id", "reached", "links"])

    grouped = in_bounded_groups(rows, "bucket", "class_id", BLOCK_ROWS)
    return grouped.mapInArrow(link, "class_id long, reached long, links long")


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per vec_id of ``vectors`` (vec_id, embedding, label).

    Vectors of one label are linked when their cosine is at least ``min_cosine``;
    component_id is the smallest vec_id that links reach, and the vector that has
    it is kept. Vectors that are NULL, empty, zero or hold a NULL or non-finite
    component, and vectors without a label, link with nothing. Of a repeated vec_id
    the smallest vector counts. Rows without a vec_id are treated as one vector.
    """
    rows = materialize(one_row_per_id(vectors.select("vec_id", "embedding", "label"), "label"), "vectors")
    fit = F.col("label").isNotNull() & usable("embedding") & F.exists("embedding", lambda x: x != 0)
    content = [F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2")]
    members = rows.where(fit & F.col("vec_id").isNotNull()).select("vec_id", "label", "embedding", *content)
    same = ["label", "h1", "h2"]
    classes = materialize(
        members.groupBy(*same).agg(F.min("vec_id").alias("class_id"), F.min("embedding").alias("embedding"),
                                   F.count(F.lit(1)).alias("copies")), "vector-classes")
    pairs = materialize(near_pairs(classes, min_cosine), "vector-links")
    parts = connected_components(pairs, "class_id", "reached")
    counts = pairs.groupBy("class_id").agg(F.sum("links").alias("links"))
    results = materialize(
        classes.select(*same, "class_id", "copies").join(counts, "class_id", "left")
        .join(parts.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "class_id").alias("component_id")), "class-results")
    placed = members.select("vec_id", *same).join(small_side(results), same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~fit | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return placed.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
