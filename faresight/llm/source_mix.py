"""Mixing sources to target weights in blocks of a fixed number of words.

Each source's documents are laid end to end in a pseudorandom order and cut
into blocks. A source gets as many slots of the mix as its target needs, and
every slot draws its output shard, so the number of blocks that a shard gets
from each source is a multinomial draw. A slot's number is mapped to a block
by a pseudorandom permutation of the source's block numbers, so no block comes
again before all others have come. Slots and blocks are joined by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm.frames import column, columns_except, cut_lineage, free_name
from faresight.llm.running_totals import order_of, with_running_total
from faresight.llm.words import WORD_PATTERN

RESULT = ("size", "source_size", "target", "taken", "spans")
#: Steps of the permutations: primes that cannot all divide one number of blocks.
STEPS = (1_000_000_007, 998_244_353, 754_974_721)
SLOTS_PER_TASK = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Words that each source should give, from (source, source_size).

    Sources in order of their code points, null last, take the weights in
    turn. They share the words of all sources by weight, but none gives more
    than ``most`` times its size; what it can't give is shared out again. The
    level ``words per unit of weight`` where that comes out even is found from
    the sources in order of the level at which each is exhausted.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.row_number().over(by_name) - 1
    weighed = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights)))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    spent = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) - spent) / left
    levels = weighed.withColumn("level", F.when(level * F.col("weight") <= limit * (1 + 1e-12), level))
    best = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levels.select("source", "source_size", F.least(limit, best * F.col("weight")).alias("target"))


def _slots(targets: DataFrame, block_words: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """(group, block, shard, slot, words): the blocks that the mix takes, and how many words of each."""
    per_source = targets.where("source_size > 0 and round(target) > 0").select(
        F.xxhash64("source").alias("group"),
        F.expr(f"(source_size + {block_words - 1}) div {block_words}").alias("blocks"),
        F.expr("cast(round(target) as long) div source_size").alias("rounds"),
        F.expr("cast(round(target) as long) % source_size").alias("rest"),
    )
    n_slots = F.expr(f"rounds * blocks + (rest + {block_words - 1}) div {block_words}")
    step = F.coalesce(*(F.when(F.col("blocks") % s != 0, F.lit(s)) for s in STEPS))
    counted = per_source.withColumn("slots", n_slots).withColumn("step", step)
    counted = counted.withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / blocks_per_shard))
    runs = F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {SLOTS_PER_TASK}"))
    tasks = counted.withColumn("run", F.explode(runs)).repartition("group", "run")
    first = F.col("run") * SLOTS_PER_TASK
    last = F.least(first + SLOTS_PER_TASK, F.col("slots")) - 1
    slots = tasks.withColumn("slot", F.explode(F.sequence(first, last)))
    turn, number = F.expr("slot div blocks"), F.expr("slot % blocks")
    # The last number maps to the last block, which may be short, so only the last slot of a round can lack words.
    block = ((number + 1) * F.col("step") + F.col("blocks") - 1) % F.col("blocks")
    words = F.when(turn < F.col("rounds"), F.lit(block_words)).otherwise(
        F.least(F.lit(block_words), F.col("rest") - number * block_words)
    )
    shard = F.pmod(F.xxhash64(F.lit(seed), "group", "slot"), F.col("shards"))
    return slots.select("group", block.alias("block"), shard.alias("shard"), "slot", words.alias("words"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3,
    block_words: int = 1024,
    blocks_per_shard: int = 4096,
    seed: int = 17,
    key: str = "doc_id",
) -> DataFrame:
    """Every document with what the mix takes of it.

    ``size`` is its number of words, ``source_size`` and ``target`` those of
    its source and of what the source should give, ``taken`` the words that
    the mix takes of the document, counting repeats. ``spans`` says where they
    go: (shard, slot, first, length), with ``first`` a word number from 0.

    A null text has no words. Null is a source of its own. Rows that repeat
    id, source and text share what is taken of them. Every run gives the same
    mix. Columns with the names of result columns are replaced.
    """
    place, copy, copies = (free_name(documents, x) for x in ("_place", "_copy", "_copies"))
    text, source = column(documents, "text"), column(documents, "source")
    keyed = documents.withColumn(place, order_of(F.lit(seed), column(documents, key), source, text))
    size = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    sized = cut_lineage(keyed.select(F.col(place).alias("place"), source.alias("source"), size.alias("size")))

    targets = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
    slots = _slots(targets, block_words, blocks_per_shard, seed)

    rows = sized.where("size > 0").select(F.xxhash64("source").alias("group"), "place", "size")
    laid = with_running_total(rows, ["group"], "place", F.col("size"), "begin")
    blocks = F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(begin + size - 1) div {block_words}"))
    parts = laid.withColumn("block", F.explode(blocks))
    begin = F.greatest(F.col("begin"), F.col("block") * block_words)
    parts = parts.select(
        "group",
        "block",
        "place",
        (begin - F.col("begin")).alias("first"),
        (begin - F.col("block") * block_words).alias("offset"),
        (F.least(F.expr("begin + size"), (F.col("block") + 1) * block_words) - begin).alias("length"),
    )
    taken = parts.join(slots, ["group", "block"]).withColumn("length", F.least("length", F.expr("words - offset")))
    spans = taken.where("length > 0").groupBy("place").agg(F.sort_array(F.collect_list(F.struct("shard", "slot", "first", "length"))).alias("spans"))
    per_row = sized.groupBy("place", "source").agg(F.max("size").alias("size"), F.count("*").alias(copies))
    per_row = per_row.join(spans, "place", "left").join(targets, per_row["source"].eqNullSafe(targets["source"])).select(
        F.col("place").alias(place), "size", "source_size", "target", "spans", copies
    )

    numbered = keyed.select(*columns_except(keyed, RESULT))
    numbered = numbered.withColumn(copy, F.row_number().over(Window.partitionBy(place).orderBy(place)) - 1)
    mixed = numbered.join(per_row, place)
    own = F.filter(F.coalesce("spans", F.array()), lambda span, i: i % F.col(copies) == F.col(copy))
    mixed = mixed.withColumn("spans", own)
    taken_words = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return mixed.select(*columns_except(mixed, [place, copy, copies, "spans"]), taken_words.alias("taken"), "spans")


def mixed_texts(mixed: DataFrame, original: list[str]) -> DataFrame:
    """The texts of the mix: one row for each span, with the ``original`` columns of its document.

    White space inside a span stays as it was. ``n_chars`` is counted anew.
    """
    words, span = free_name(mixed, "_words"), free_name(mixed, "_span")
    # Through explode, the words are found once for all spans of a document.
    spaced = r"[\x20\x09-\x0D]*" + WORD_PATTERN + r"(?:[\x20\x09-\x0D]+$)?"
    split = mixed.where("taken > 0").withColumn(words, F.explode(F.array(F.regexp_extract_all("text", F.lit(spaced), F.lit(0)))))
    cut = F.transform("spans", lambda s: F.array_join(F.slice(F.col(words), (s["first"] + 1).cast("int"), s["length"].cast("int")), ""))
    texts = split.withColumn(span, F.explode(cut))
    new = {"text": F.col(span), "n_chars": F.length(span).cast("long")}
    return texts.select(*(new[c].alias(c) if c in new else column(texts, c) for c in original))
