"""Linking the members of hash buckets to one leader each, without gathering a bucket.

A bucket's leader is its member with the smallest ``rank``. The rows of one Arrow
batch are reduced first: within the batch each bucket keeps only its best member,
and the others are linked to that one at once. So a bucket that holds a third of all
rows sends one row per batch through the shuffle. After it, rows stream past in
order of bucket and rank, and each is linked to the first of its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def leader_rows(bucket: np.ndarray, rank: np.ndarray, payload: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One batch of members (arrays of 64-bit numbers), each linked to the best of its bucket in this batch.

    ``rank`` is compared as signed numbers and ties go to the earlier position. It is
    not kept, since :func:`link_to_leaders` states it anew. Members that have their leader
    need not meet the rest of their bucket any more, so they are dealt out evenly.
    """
    order = np.lexsort((rank.view(np.int64), bucket))
    ordered = bucket[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]][: len(order)]
    leader = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    spread = np.arange(len(order), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    columns = {"bucket": pa.array(np.where(first, ordered, ordered ^ spread).view(np.int64))}
    columns |= {name: pa.array(values[order].view(np.int64)) for name, values in payload.items()}
    columns |= {f"lead_{name}": pa.array(values[leader].view(np.int64), mask=first) for name, values in payload.items()}
    return pa.RecordBatch.from_pydict(columns)


def link_to_leaders(members: DataFrame, payload: list[str], rank: F.Column) -> DataFrame:
    """Rows ``payload`` plus ``lead_<column>`` for every member that is not its bucket's leader.

    ``members`` holds rows of :func:`leader_rows`: lead columns are NULL for members
    that still have no leader. ``rank`` is computed from bucket and payload.
    """
    leads = [f"lead_{c}" for c in payload]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_bucket, last = None, [0] * len(payload)
        for batch in batches:
            if not batch.num_rows:
                continue
            column = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            linked = ~column[leads[0]].is_null().to_numpy(zero_copy_only=False)
            if linked.any():
                done = pa.array(linked)
                yield pa.RecordBatch.from_arrays([column[c].filter(done) for c in payload + leads], names=payload + leads)
            values = [column[c].to_numpy(zero_copy_only=False)[~linked] for c in payload]
            bucket = column["bucket"].to_numpy(zero_copy_only=False)[~linked]
            if not len(bucket):
                continue
            first = np.r_[bucket[0] != last_bucket, bucket[1:] != bucket[:-1]]
            at = np.maximum.accumulate(np.where(first, np.arange(len(bucket)), -1))
            leaders = [np.where(at >= 0, v[at], known) for v, known in zip(values, last)]
            last_bucket, last = bucket[-1], [v[-1] for v in leaders]
            if not first.all():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v[~first], pa.int64()) for v in values + leaders], names=payload + leads)

    ordered = members.repartition("bucket").sortWithinPartitions("bucket", rank, *payload)
    return ordered.mapInArrow(stream, ", ".join(f"{c} long" for c in payload + leads))


def member_schema(payload: list[str]) -> str:
    """The columns that :func:`leader_rows` returns."""
    return ", ".join(f"{c} long" for c in ["bucket", *payload, *(f"lead_{c}" for c in payload)])
