"""Exact duplicates found with a Bloom filter, so that only suspects are shuffled.

The first pass hashes every text to two positions of a bit array and keeps the
positions that more than one row sets. The second pass tests every row: a row
with a position of its own is unique and passes straight through, and only
rows whose two positions are both shared are grouped by their full digest.

The filter is broadcast, so its size is bounded by MAX_BITS. On a table too
large for it, more unique rows count as suspects and are shuffled (as digests
and the selected columns); the result stays the same.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm.frames import column, columns_except, cut_lineage, free_name

BITS_PER_ROW = 16
MIN_BITS, MAX_BITS = 1 << 16, 1 << 28
WORD_BITS = 64
RESULT = ("keep_id", "group_size", "kept", "text_sha256")


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _positions(text: Column, n_bits: int) -> tuple[Column, Column]:
    """Two positions in the filter; texts that are equal once normalised have the same ones."""
    mixed = F.xxhash64(F.lower(F.coalesce(text, F.lit(""))))
    return mixed.bitwiseAND(n_bits - 1), F.shiftrightunsigned(mixed, 32).bitwiseAND(n_bits - 1)


def repeated_bits(texts: DataFrame, text: str, n_bits: int) -> DataFrame:
    """The filter: (word, bits) with a bit for each position that more than one row sets."""
    set_by = texts.select(F.explode(F.array(*_positions(column(texts, text), n_bits))).alias("position"))
    shared = set_by.groupBy("position").agg(F.count("*").alias("rows")).where("rows > 1")
    bit = F.expr(f"shiftleft(1L, cast(position % {WORD_BITS} as int))")
    return shared.groupBy(F.expr(f"position div {WORD_BITS}").alias("word")).agg(F.bit_or(bit).alias("bits"))


def _with_suspicion(rows: DataFrame, text: str, bits: DataFrame, n_bits: int, suspect: str) -> DataFrame:
    """The rows and whether both positions of their text are shared."""
    held = [column(rows, c) for c in rows.columns]
    tests = []
    for i, position in enumerate(_positions(column(rows, text), n_bits)):
        place, word, found = (free_name(rows, f"_{part}{i}") for part in ("place", "word", "found"))
        filtered = F.broadcast(bits.select(F.col("word").alias(word), F.col("bits").alias(found)))
        rows = rows.withColumn(place, position)
        rows = rows.join(filtered, F.expr(f"`{place}` div {WORD_BITS}") == F.col(word), "left")
        mask = F.expr(f"shiftleft(1L, cast(`{place}` % {WORD_BITS} as int))")
        tests.append(F.coalesce(F.col(found).bitwiseAND(mask) != 0, F.lit(False)))
    return rows.select(*held, (tests[0] & tests[1]).alias(suspect))


def mark_exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text equals an empty one. Of equal texts the row with the largest key
    stays, and if that very row is repeated, one copy of it; a null key is
    smaller than any other. Columns with the names of result columns are
    replaced.
    """
    rows = documents.select(*columns_except(documents, RESULT))
    n_bits = MIN_BITS
    while n_bits < min(MAX_BITS, BITS_PER_ROW * documents.count()):
        n_bits *= 2
    bits = cut_lineage(repeated_bits(rows, text, n_bits))
    suspect = free_name(rows, "_suspect")
    tested = _with_suspicion(rows, text, bits, n_bits, suspect)
    digest = F.sha2(normalised(column(rows, text)), 256)

    unique = tested.where(~F.col(suspect)).select(
        *columns_except(tested, [suspect]),
        column(tested, key).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        digest.alias("text_sha256"),
    )

    copy = free_name(rows, "_copy")
    same_row = Window.partitionBy("text_sha256", column(rows, key)).orderBy(column(rows, key))
    suspects = tested.where(suspect).drop(suspect).withColumn("text_sha256", digest)
    groups = suspects.groupBy("text_sha256").agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size"))
    numbered = suspects.withColumn(copy, F.row_number().over(same_row))
    # Written first, both sides of the join are plain shuffles, and a group with very many copies can be split.
    grouped = numbered.join(cut_lineage(groups), "text_sha256")
    stays = column(grouped, key).eqNullSafe(F.col("keep_id")) & (F.col(copy) == 1)
    return unique.unionByName(grouped.withColumn("kept", stays).drop(copy))
