"""Shards of nearly equal bytes by a histogram sort: find exact splitters first, exchange once.

Documents are ordered by a key whose upper bits come from the text and whose
lower bits come from the document's id, so equal texts are neighbours. To find
the key below which a wanted share of all bytes lies, the exact bytes are
counted below evenly spaced probes; where no probe is close enough, the
interval that holds the goal gets finer probes in the next count. Then each
document moves once, to the piece of a shard that its key belongs to.

A splitter falls between groups of equal texts unless a group is too large for
the shards to stay equal.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm.frames import column, columns_except, cut_lineage, free_name

TEXT_BITS, ID_BITS = 39, 24
KEY_BITS = TEXT_BITS + ID_BITS
LAST_KEY = (1 << KEY_BITS) - 1
#: How many low bits of the key each count leaves open; ID_BITS is the last between whole texts.
LEVELS = (51, 42, 33, ID_BITS, 16, 8, 0)
#: Error allowed in a splitter, as a share of a shard's bytes, and the largest group kept whole.
TOLERANCE, WHOLE_GROUP = 0.005, 0.04
PIECES = 8
RESULT = ("size", "shard", "slot")


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none if null) and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sort_key(text: Column, key: Column) -> Column:
    """KEY_BITS bits: a hash of the text above a hash of the id."""
    upper = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    return F.shiftleft(upper, ID_BITS) + F.shiftrightunsigned(F.xxhash64(key), 64 - ID_BITS)


def find_splitters(sizes: DataFrame, n_shards: int, pieces: int = PIECES) -> list[int]:
    """Ascending keys that part the bytes of ``sizes`` (key, size) into ``n_shards * pieces`` nearly equal ranges.

    Each count returns at most as many rows as there are open splitters times
    the probes of a level.
    """
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    share = total / n_shards
    goals = {i: total * i / (n_shards * pieces) for i in range(1, n_shards * pieces)}
    splitters, inside, begins = {}, {0: list(goals)}, {0: 0}
    above = KEY_BITS
    for level in LEVELS:
        rows = sizes.select(F.shiftright("key", level).alias("probe"), F.shiftright("key", above).alias("range"), "size")
        if above < KEY_BITS:
            rows = rows.where(F.col("range").isin(list(inside)))
        counted = rows.groupBy("range", "probe").agg(F.sum("size").alias("size")).orderBy("probe").toPandas()
        still, starts = {}, {}
        for interval, wanted in inside.items():
            own = counted[counted["range"] == interval]
            probes, ends = own["probe"].to_numpy(), begins[interval] + own["size"].to_numpy().cumsum()
            for i in wanted:
                if not len(ends):
                    splitters[i] = LAST_KEY
                    continue
                at = min(int(np.searchsorted(ends, goals[i])), len(ends) - 1)
                before = int(ends[at - 1]) if at else begins[interval]
                to_end = ends[at] - goals[i] < goals[i] - before
                error = min(ends[at] - goals[i], goals[i] - before)
                is_shard = i % pieces == 0
                close = error <= share * (TOLERANCE if is_shard else 10 * TOLERANCE)
                whole = level == ID_BITS and is_shard and ends[at] - before <= share * WHOLE_GROUP
                if close or whole or level == 0:
                    splitters[i] = min(int(probes[at] + to_end) << level, LAST_KEY)
                else:
                    still.setdefault(int(probes[at]), []).append(i)
                    starts[int(probes[at])] = before
        inside, begins, above = still, starts, level
        if not inside:
            break
    return np.maximum.accumulate([splitters[i] for i in sorted(splitters)]).tolist()


def shard_documents(documents: DataFrame, n_shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its ``size``, its ``shard`` and its ``slot`` in the shard (from 0, without gaps).

    The shards' bytes are nearly equal; within a shard documents are ordered
    by the sort key. A null text has size 1. Rows that repeat both id and text
    cannot be told apart and stay neighbours. Columns with the names of result
    columns are replaced.
    """
    place, piece, before = (free_name(documents, x) for x in ("_key", "_piece", "_before"))
    rows = documents.select(
        *columns_except(documents, RESULT),
        text_size(column(documents, text)).alias("size"),
        sort_key(column(documents, text), column(documents, key)).alias(place),
    )
    sizes = cut_lineage(rows.select(F.col(place).alias("key"), "size"))
    splitters = F.array(*map(F.lit, find_splitters(sizes, n_shards))).cast("array<long>")

    def piece_of(value: str) -> Column:
        return F.size(F.filter(splitters, lambda splitter: splitter <= F.col(value)))

    counts = sizes.groupBy(piece_of("key").alias(piece)).agg(F.count("*").alias(before))
    earlier = Window.partitionBy(F.expr(f"{piece} div {PIECES}")).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))

    within = Window.partitionBy(piece).orderBy(place, column(rows, key))
    moved = rows.withColumn(piece, piece_of(place)).withColumn("slot", F.row_number().over(within) - 1)
    # One row for each piece.
    numbered = moved.join(F.broadcast(counts), piece)
    return numbered.select(
        *columns_except(numbered, [place, piece, before, "slot"]),
        F.expr(f"cast({piece} div {PIECES} as int)").alias("shard"),
        (F.col("slot") + F.col(before)).cast("long").alias("slot"),
    )
