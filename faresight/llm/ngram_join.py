"""Linking documents whose sets of word n-grams are nearly equal, by their rarest n-grams.

All documents order their n-grams alike, rare ones first. Two sets can only be
as similar as asked if their first few n-grams, the prefixes, have one in
common, so sets are joined on these. Of a pair that meets at its first common
n-gram, three more filters tell whether it can be similar:

- length: the smaller set must be large enough;
- position: enough n-grams must be left on both sides from there on;
- suffix: parity bits of what follows on either side tell how many n-grams
  differ at least.

What passes is verified once, on the whole sets. Equal sets are one set from
the start. Then each prefix n-gram's foremost set is compared with all others
that have it, and only sets that are still in different groups are joined with
each other, so groups of many near copies don't make all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.components import connected_components
from faresight.llm.frames import column, cut_lineage
from faresight.llm.shingles import each_text, shingles
from faresight.llm.words import mix, slices, split_words

WIDTH, LEAST_PERCENT = 3, 90
#: N-grams are counted in a table of this many bits; rare ones share its cells, which the order survives.
CELL_BITS = 18
#: A prefix n-gram that more sets share is joined in several parts.
PART_ROWS = 500
#: Text whose words are held at a time.
SLICE_BYTES = 1 << 20
#: Up to so many keys are sent to all tasks to fetch their texts; more are joined with a shuffle.
MOST_SENT = 1_000_000
PREFIX = "tokens array<long>, low array<long>, high array<long>"


def ngram_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text in ascending order of their hashes, A to Z read as lower case."""
    for _, part in slices(texts, SLICE_BYTES):
        for words in each_text(split_words(pc.ascii_lower(part))):
            yield np.unique(shingles(words, width))


def _cells(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def ngram_counts(texts: DataFrame, width: int = WIDTH) -> np.ndarray:
    """In how many texts each cell's n-grams occur, over the one column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for ngrams in ngram_sets(batch.column(0), width):
                np.add.at(found, _cells(ngrams), 1)
        cell = np.flatnonzero(found)
        yield pa.record_batch({"cell": cell, "n": found[cell]})

    rows = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
    counts[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return counts


def set_hash(ngrams: np.ndarray) -> int:
    return int(mix(np.array([mix(ngrams).sum(dtype=np.uint64)]))[0].view(np.int64))


def least_common(sizes: int, percent: int) -> int:
    """N-grams that two sets of ``sizes`` in total must share to be ``percent`` similar."""
    return -(-percent * sizes // (100 + percent))


def prefix(ngrams: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A set's first n-grams, rare ones first, each with two words of parity bits of what follows it."""
    n = len(ngrams)
    ordered = ngrams[np.lexsort((ngrams, counts[_cells(ngrams)]))]
    length = n + percent * n // -100 + 1 if n else 0
    bits = np.uint64(1) << (ordered & np.uint64(63))
    sides = [np.where((ordered >> np.uint64(6)) & np.uint64(1) == side, bits, np.uint64(0)) for side in (0, 1)]
    after = [np.bitwise_xor.reduce(s) ^ np.bitwise_xor.accumulate(s)[:length] for s in sides]
    return ordered[:length].view(np.int64), after[0].view(np.int64), after[1].view(np.int64)


def can_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two members with a common n-gram pass the filters, if it is the first that they share.

    The smaller set needs a shorter prefix to meet the larger one.
    """
    total = f"({a}.n + {b}.n)"
    common = f"(({percent} * {total} + {99 + percent}) div {100 + percent})"
    foremost = (f"{x}.place <= {x}.n - ({2 * percent} * {x}.n + {99 + percent}) div {100 + percent}" for x in (a, b))
    smaller_indexed = "if(({0}.n, {0}.node) < ({1}.n, {1}.node), {2}, {3})".format(a, b, *foremost)
    length = f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"
    position = f"least({a}.n - {a}.place, {b}.n - {b}.place) >= {common}"
    differing = f"{a}.place + {b}.place + bit_count({a}.low ^ {b}.low) + bit_count({a}.high ^ {b}.high)"
    return F.expr(f"{smaller_indexed} and {length} and {position} and {differing} <= {total} - 2 * {common}")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for pair in zip(left, right, strict=True):
            x, y = (np.frombuffer(ngrams.as_buffer(), dtype=np.uint64) for ngrams in pair)
            both = np.sort(np.concatenate((x, y)))
            found.append(int((both[1:] == both[:-1]).sum()) >= least_common(len(x) + len(y), percent))
        return pa.array(found, type=pa.bool_())

    left, right = (sets.select(F.col("node").alias(n), F.col("ngrams").alias(f"{n}_ngrams")) for n in "ab")
    return pairs.distinct().join(left, "a").join(right, "b").where(similar("a_ngrams", "b_ngrams")).select("a", "b")


def _ordered_pair(a: str, b: str) -> tuple[Column, Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _between_groups(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different groups that share a prefix n-gram and pass the filters.

    Of two such sets at least one is outside the n-gram's largest group, so
    only those are joined with all others.
    """
    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = grouped.groupBy("token", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("token").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("n_groups"), F.sum("size").alias("size"))
    largest = largest.where("n_groups > 1").select("token", "largest", F.expr(f"cast(size div {PART_ROWS} + 1 as int)").alias("parts"))
    open_members = cut_lineage(grouped.join(largest, "token"))
    outside = open_members.where("component != largest").withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) as int)"))
    everyone = open_members.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    x, y = outside.alias("x"), everyone.alias("y")
    once = F.expr("x.component != y.component and (y.component = y.largest or x.node < y.node)")
    met = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.part") == F.col("y.part")) & once & can_be_similar("x", "y", percent))
    return met.select(*_ordered_pair("x.node", "y.node"))


def link_by_ngrams(documents: DataFrame, key: str = "doc_id", width: int = WIDTH, percent: int = LEAST_PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for every document.

    ``n_shingles`` is the number of distinct runs of ``width`` words; a text
    with fewer words is one run. Two documents are linked when the runs that
    both have are at least ``percent`` of those that either has, and
    ``component_id`` is the smallest key that can be reached over links. A null
    text or one without words has no runs and no links. Repeated rows are
    linked like other equal texts. A null key is never the smallest unless all
    are. Other columns are left out.
    """
    texts = documents.select(column(documents, key).alias("id"), column(documents, "text").alias("text"))
    counts = documents.sparkSession.sparkContext.broadcast(ngram_counts(texts.select("text"), width))

    @F.arrow_udf(f"node long, n int, {PREFIX}")
    def signature(values: pa.Array) -> pa.Array:
        nodes, sizes, prefixes = [], [], [prefix(np.zeros(0, dtype=np.uint64), counts.value, percent)]
        for ngrams in ngram_sets(values, width):
            nodes.append(set_hash(ngrams))
            sizes.append(len(ngrams))
            prefixes.append(prefix(ngrams, counts.value, percent))
        bounds = pa.array(np.cumsum([len(p[0]) for p in prefixes], dtype=np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x))) for x in zip(*prefixes, strict=True)]
        return pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), *lists], ["node", "n", "tokens", "low", "high"])

    @F.arrow_udf("node long, ngrams binary")
    def whole_set(values: pa.Array) -> pa.Array:
        nodes, sets = [], []
        for ngrams in ngram_sets(values, width):
            nodes.append(set_hash(ngrams))
            sets.append(ngrams.tobytes())
        return pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "ngrams"])

    found = cut_lineage(texts.select("id", signature("text").alias("s")).select("id", "s.*"))
    firsts = [F.any_value(c).alias(c) for c in ("n", "tokens", "low", "high")]
    nodes = found.where("n > 0").groupBy("node").agg(*firsts)
    each = F.posexplode(F.arrays_zip("tokens", "low", "high")).alias("place", "each")
    members = nodes.select("node", "n", each).selectExpr("each.tokens as token", "node", "n", "place", "each.low", "each.high")
    shared = members.groupBy("token").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    members = cut_lineage(members.join(shared.select("token"), "token"))

    foremost = members.groupBy("token").agg(F.min(F.struct("place", "n", "node", "low", "high")).alias("first"))
    met = members.join(foremost, "token").alias("m").where("m.node != m.first.node").where(can_be_similar("m", "m.first", percent))
    met = cut_lineage(met.select(*_ordered_pair("m.node", "m.first.node")).distinct())

    def sets_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        keys = cut_lineage(found.select("id", "node").join(wanted, "node").groupBy("node").agg(F.min("id").alias("id")))
        keys = F.broadcast(keys) if keys.count() <= MOST_SENT else keys
        rows = texts.join(keys, texts["id"].eqNullSafe(keys["id"])).select("node", whole_set("text").alias("s"))
        # Rows may share a key and differ in their texts.
        return cut_lineage(rows.where("node = s.node").select("node", "s.ngrams"))

    links = cut_lineage(_verified(met, sets_of(met), percent))
    others = cut_lineage(_between_groups(members, connected_components(links), percent).distinct())
    links = links.union(_verified(others, sets_of(others), percent))
    labels = found.select("id", "node", "n").join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labels.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    rows = labels.join(smallest, "component", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return rows.select(F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"))
