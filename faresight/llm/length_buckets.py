"""Packing texts of different lengths into padded batches with little padding.

All rows of a batch are padded to the length of its bucket. Dynamic
programming over the histogram of all lengths chooses the bucket lengths that
give the least padding in total. Inside each bucket, batches take as many rows
as fit a fixed number of tokens, padding included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.frames import column, columns_except, cut_lineage, free_name
from faresight.llm.running_totals import order_of, with_running_total

RESULT = ("part", "first_token", "length", "bucket_length", "batch", "place")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Bucket lengths, at most ``n_buckets``, with the least total padding.

    ``lengths`` are distinct and ascending. ``cost[j]`` is the least padding of
    the first j lengths with the buckets used so far; each further bucket ends
    at a length i and takes everything after the previous bucket's end.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate(([0], np.cumsum(counts))).astype(float)
    tokens = np.concatenate(([0], np.cumsum(counts * lengths))).astype(float)
    cost, previous = np.where(np.arange(n + 1) == 0, 0.0, np.inf), []
    for _ in range(min(n_buckets, n)):
        step, chosen = cost.copy(), np.full(n + 1, -1)
        for i in range(1, n + 1):
            padding = cost[:i] + lengths[i - 1] * (rows[i] - rows[:i]) - (tokens[i] - tokens[:i])
            at = int(padding.argmin())
            if padding[at] < step[i]:
                step[i], chosen[i] = padding[at], at
        cost = step
        previous.append(chosen)
    boundaries, end = [], n
    for chosen in reversed(previous):
        if end and chosen[end] >= 0:
            boundaries.append(int(lengths[end - 1]))
            end = int(chosen[end])
    return boundaries[::-1]


def pack(
    documents: DataFrame,
    n_tokens: Column,
    key: str = "doc_id",
    max_length: int = 2048,
    batch_tokens: int = 65_536,
    n_buckets: int = 16,
) -> DataFrame:
    """Every document with the batches its tokens go to.

    A document longer than ``max_length`` is cut into parts of that length,
    one row each: ``first_token`` and ``length`` say which tokens, ``batch``
    and ``place`` where they go, and ``bucket_length`` how long the batch's
    rows are. Batches are numbered within their bucket. A document without tokens has one row with
    length 0 and no batch. Input columns with the names of result columns are
    replaced; repeated rows are packed once each.
    """
    total, order, slot = (free_name(documents, x) for x in ("_total", "_order", "_slot"))
    counted = documents.select(*columns_except(documents, RESULT), F.coalesce(n_tokens, F.lit(0)).alias(total))
    last_part = F.greatest(F.expr(f"(`{total}` - 1) div {max_length}"), F.lit(0))
    parts = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last_part)).alias("part"))
    first = F.col("part") * max_length
    parts = parts.select(
        *columns_except(parts, [total]),
        first.alias("first_token"),
        F.least(F.col(total) - first, F.lit(max_length)).cast("int").alias("length"),
        order_of(column(parts, key), F.col("part")).alias(order),
    )
    parts = cut_lineage(parts)

    # At most max_length rows, whatever the number of documents.
    histogram = parts.where("length > 0").groupBy("length").count().orderBy("length").toPandas()
    boundaries = best_boundaries(histogram["length"].to_numpy(), histogram["count"].to_numpy(), n_buckets)
    ends = F.array(*map(F.lit, boundaries)).cast("array<int>")
    bucket = F.when(F.col("length") > 0, F.array_min(F.filter(ends, lambda end: end >= F.col("length"))))

    placed = with_running_total(parts.withColumn("bucket_length", bucket), ["bucket_length"], order, F.lit(1), slot)
    rows_each = F.greatest(F.lit(1), F.expr(f"{batch_tokens} div bucket_length"))
    full = F.col("bucket_length").isNotNull()
    return placed.select(
        *columns_except(placed, [order, slot]),
        F.when(full, F.floor(F.col(slot) / rows_each)).alias("batch"),
        F.when(full, F.col(slot) % rows_each).alias("place"),
    )
