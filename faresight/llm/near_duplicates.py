"""Near duplicates by weighted min-hashing of word shingles, with every link verified.

1. Equal texts are one text from here on.
2. Each text's weighted shingles are sampled consistently. Texts with an equal
   band of samples share a bucket.
3. In each bucket the most central text leads: it is compared with all others,
   first by their samples, then, where these leave it open, by their exact
   weighted Jaccard similarity. Texts that stay open are led by the most
   central of them, as long as such leaders find enough similar texts.
4. Two texts of a bucket that no leader has joined can still be similar. Not
   both are similar to the bucket's most central text, so they must share some
   of their differences from it: shingles that it lacks, or that only it has.
   Texts are joined on those differences, and every pair is verified.
   Connected texts form a class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.components import connected_components
from faresight.llm.frames import column, columns_except, cut_lineage, free_name
from faresight.llm.shingles import WeightedSampler, document_shares, rarity, weighted_jaccard, weighted_shingles, words_of
from faresight.llm.words import mix

#: With 14 bands of 4 samples, texts of similarity 0.8 share a bucket with probability 0.9994.
BANDS, SAMPLES = 14, 4
LEAST_SIMILARITY = 0.8
#: Texts are compared in full unless their samples put them further than this below the similarity asked for.
MARGIN = 0.25
#: Parity bits of a text's shingles, in words of 64 bits.
PARITY_WORDS = 8
#: New leaders are named while at least this share of their comparisons finds similar texts.
WORTH_LEADING = 0.15
#: A difference that more texts share is joined in several parts.
PART_ROWS = 500
RESULT = ("class_id", "class_size", "kept")


def _similar(texts: DataFrame, rarities, least: float):
    """An expression that tells whether two texts are similar enough."""
    shared = texts.sparkSession.sparkContext.broadcast(rarities)

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        # Pairs of the same leader come together; its shingles are made once.
        unique = left.dictionary_encode()
        leaders = [weighted_shingles(w, shared.value) for w in words_of(unique.dictionary)]
        others = (weighted_shingles(w, shared.value) for w in words_of(right))
        return pa.array([weighted_jaccard(leaders[i], other) >= least for i, other in zip(unique.indices.to_pylist(), others, strict=True)])

    return similar


def _differences(texts: DataFrame, rarities, least: float):
    """An expression for how a text differs from its leader, as far as similar texts must share it.

    Let a text lack the weight a of its leader's shingles and have the weight b
    beyond them; its ``cost`` is a + least * b, and it is similar to the leader
    if that is at most ``free`` = (1 - least) * the leader's weight. Two texts
    are similar just if the differences they share weigh at least (the sum of
    their costs - free) / (1 + least). In an order common to all texts, the first
    difference that two texts share has all others behind it, so on both sides
    the weight from there on, ``rest``, is at least as much. Differences with too
    little behind them for any partner are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(rarities)

    def differing(leader, other) -> dict:
        hashes = np.union1d(leader[0], other[0])
        change = np.zeros(len(hashes))
        change[np.searchsorted(hashes, other[0])] = other[1]
        change[np.searchsorted(hashes, leader[0])] -= leader[1]
        added = change > 0
        # What texts add is rarer than what they lack, so it comes first.
        order = np.concatenate((np.flatnonzero(added), np.flatnonzero(change < 0)))
        weights = np.abs(change[order])
        cost, free = float(-change[~added].sum() + least * change[added].sum()), float((1 - least) * leader[1].sum(dtype=float))
        rest = np.cumsum(weights[::-1])[::-1] * (1 + least) + 1e-3
        enough = rest >= (cost - free if cost > free else cost)
        marks = mix(hashes[order] + added[order].astype(np.uint64)).view(np.int64)
        return {"cost": cost, "free": free, "shared": [{"mark": m, "rest": r} for m, r in zip(marks[enough].tolist(), rest[enough].tolist(), strict=True)]}

    @F.arrow_udf("struct<cost double, free double, shared array<struct<mark long, rest double>>>")
    def differences(left: pa.Array, right: pa.Array) -> pa.Array:
        unique = left.dictionary_encode()
        leaders = [weighted_shingles(w, shared.value) for w in words_of(unique.dictionary)]
        others = (weighted_shingles(w, shared.value) for w in words_of(right))
        found = [differing(leaders[i], other) for i, other in zip(unique.indices.to_pylist(), others, strict=True)]
        part = pa.struct([("mark", pa.int64()), ("rest", pa.float64())])
        return pa.array(found, type=pa.struct([("cost", pa.float64()), ("free", pa.float64()), ("shared", pa.list_(part))]))

    return differences


def _sketch(samples: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Six bits of each sample, one sample a byte, then PARITY_WORDS words of parity bits and the total weight, rounded up.

    A parity bit tells whether the text has an odd number of the distinct shingles that belong to it.
    """
    odd = np.bincount((hashes % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) % 2
    parts = (samples & np.uint64(63)).astype(np.uint8), np.packbits(odd.astype(bool))
    return np.concatenate([*(p.view(np.int64) for p in parts), [int(np.ceil(weights.sum(dtype=float)))]])


def _alike(least: float) -> Column:
    """Whether ``sketch`` and ``leader_sketch`` leave a similarity of ``least`` possible.

    Of texts of that similarity, about one pair in 100,000 has so few equal
    samples. Parity bits that differ each stand for a shingle that only one of
    the texts has, with a weight of at least 1, so they never rule out a
    similar text.
    """
    equal, differing = F.lit(BANDS * SAMPLES), F.lit(0)
    n_samples = BANDS * SAMPLES // 8
    for i in range(n_samples + PARITY_WORDS):
        unequal = F.col("sketch")[i].bitwiseXOR(F.col("leader_sketch")[i])
        if i < n_samples:
            # Adding 63 to a byte of six bits sets its seventh bit unless it is zero.
            equal = equal - F.bit_count((unequal + F.lit(0x3F3F3F3F3F3F3F3F)).bitwiseAND(F.lit(0x4040404040404040)))
        else:
            differing = differing + F.bit_count(unequal)
    weight = F.col("sketch")[n_samples + PARITY_WORDS] + F.col("leader_sketch")[n_samples + PARITY_WORDS]
    return (equal >= (least - MARGIN) * BANDS * SAMPLES) & (differing * (1 + least) <= weight * (1 - least) + 1e-6)


def _close_groups(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node within two links, equal for all that one node is linked to."""
    both = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
    nearest = both.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "b")
    return both.join(nearest, "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("component"))


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (leader, node) with ``leader_text`` and ``node_text``."""
    left, right = (texts.select(F.col("node").alias(n), F.col("text").alias(f"{n}_text")) for n in ("leader", "node"))
    return pairs.join(right, "node").join(left, "leader")


def _led_links(members: DataFrame, texts: DataFrame, similar, least: float) -> DataFrame:
    """Verified links (a, b) of texts with the leaders of their buckets.

    A group of linked nodes is open in a bucket while none of its nodes has led
    there. In each round the most central open group of a bucket leads.
    """
    links, first = members.sparkSession.createDataFrame([], "a long, b long"), True
    members = members.withColumn("led", F.lit(False))
    while True:
        grouped = members if first else members.join(_close_groups(links), "node", "left")
        component = F.col("node") if first else F.coalesce("component", "node")
        members = cut_lineage(grouped.withColumn("component", component))
        best = F.max(F.struct("central", "node", "sketch")).alias("best")
        groups = members.groupBy("bucket", "component").agg(best, F.bool_or("led").alias("settled"), F.count_if(~F.col("led")).alias("left"))
        central = F.max(F.when(~F.col("settled"), F.struct("best", "component"))).alias("first")
        buckets = groups.groupBy("bucket").agg(central, F.count("*").alias("n_groups"), F.sum("left").alias("n_left"))
        leading = buckets.where("n_groups > 1 and first is not null and n_left > 1")
        leaders = cut_lineage(leading.selectExpr("bucket", "first.best.node as leader", "first.component as of_leader", "first.best.sketch as leader_sketch"))
        pairs = members.where("not led").join(leaders, (members["bucket"] == leaders["bucket"]) & (F.col("component") != F.col("of_leader")) & _alike(least))
        pairs = pairs.select("leader", "node", F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).dropDuplicates(["a", "b"])
        compared = cut_lineage(_with_texts(pairs, texts).select("a", "b", similar("leader_text", "node_text").alias("linked")))
        n, n_linked = compared.agg(F.count("*"), F.count_if("linked")).first()
        links = cut_lineage(compared.where("linked").select("a", "b").union(links))
        if n_linked <= WORTH_LEADING * n:
            return links
        leads = leaders.select("bucket", F.col("leader").alias("node"), F.lit(True).alias("leads"))
        members = members.join(leads, ["bucket", "node"], "left").select("bucket", "node", "central", "sketch", F.expr("led or leads is not null").alias("led"))
        first = False


def _linked_components(members: DataFrame, texts: DataFrame, similar, differences, least: float) -> DataFrame:
    """(node, component) for the nodes with a verified link to another that shares a bucket with them.

    ``members`` has (bucket, node, central, sketch).
    """
    links = _led_links(members, texts, similar, least)
    grouped = members.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    grouped = cut_lineage(grouped)
    central = grouped.groupBy("bucket").agg(F.max(F.struct("central", "node")).alias("best")).selectExpr("bucket", "best.node as leader")
    others = grouped.join(central, "bucket").where("node != leader")
    split = others.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_nodes = others.join(split, "bucket").select("leader", "node", "component", "sketch").dropDuplicates(["leader", "node"])
    differing = _with_texts(open_nodes, texts).withColumn("d", differences("leader_text", "node_text"))
    differing = cut_lineage(differing.select("leader", "node", "component", "sketch", "d.*"))
    marked = differing.select("leader", "node", "component", F.inline("shared"))
    # Most differences are a single text's own; those of many texts are dealt out in parts.
    common = marked.groupBy("leader", "mark").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    common = common.where("low != high").select("leader", "mark", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    # Only the few differences that texts of several groups share carry the rest of what is known of their texts.
    known = differing.select("leader", "node", "sketch", "cost", "free")
    marked = cut_lineage(marked.join(common, ["leader", "mark"]).join(known, ["leader", "node"]))
    ones = marked.withColumn("part", F.expr("pmod(xxhash64(node), parts)").cast("int"))
    names = {c: f"leader_{c}" for c in ("node", "component", "sketch", "cost", "rest")}
    all_parts = marked.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("free", "parts").withColumnsRenamed(names)
    enough = F.least("rest", "leader_rest") >= F.col("cost") + F.col("leader_cost") - F.col("free")
    pairs = ones.join(all_parts, ["leader", "mark", "part"]).where((F.col("node") < F.col("leader_node")) & (F.col("component") != F.col("leader_component")) & enough & _alike(least))
    pairs = pairs.select(F.col("leader_node").alias("leader"), "node").distinct()
    found = _with_texts(pairs, texts).where(similar("leader_text", "node_text")).select(F.col("node").alias("a"), F.col("leader").alias("b"))
    return connected_components(links.union(found))


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", least: float = LEAST_SIMILARITY) -> DataFrame:
    """Every document with its class of near duplicates: ``class_id``, ``class_size`` and ``kept``.

    Documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``least``; linked documents share a class,
    named by its smallest key, and that document is kept. Equal texts always
    share a class, also null or empty ones (null equals empty). Rows that
    repeat both key and text are one document and are marked alike. Columns
    with the names of result columns are replaced.
    """
    node = free_name(documents, "_node")
    text = F.coalesce(column(documents, "text"), F.lit(""))
    rows = documents.select(*columns_except(documents, RESULT), F.xxhash64(text).alias(node))
    rarities = rarity(document_shares(documents.select("text")))
    shared = documents.sparkSession.sparkContext.broadcast(rarities)

    @F.arrow_udf("struct<bands array<long>, sketch array<long>>")
    def signature(texts: pa.Array) -> pa.Array:
        sampler = WeightedSampler(BANDS, SAMPLES)
        columns = [], []
        for weighted in (weighted_shingles(w, shared.value) for w in words_of(texts)):
            samples = sampler.samples(*weighted)
            columns[0].append(sampler.banded(samples))
            columns[1].append(_sketch(samples, *weighted))
        return pa.StructArray.from_arrays([pa.array(c, type=pa.list_(pa.int64())) for c in columns], ["bands", "sketch"])

    signed = rows.select(F.col(node).alias("node"), column(rows, key).alias("id"), signature("text").alias("signature"))
    nodes = cut_lineage(signed.groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.any_value("signature").alias("signature")))

    members = nodes.select("node", F.explode("signature.bands").alias("bucket"))
    shared_buckets = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(members.join(shared_buckets, "bucket"))
    # The original of many copies shares more of its buckets with more of them than they do with each other.
    central = members.groupBy("node").agg(F.sum("size").alias("central"))
    sketches = central.join(nodes, "node").select("node", "central", "signature.sketch")
    members = cut_lineage(members.join(sketches, "node").select("bucket", "node", "central", "sketch"))
    wanted = members.select("node").distinct().join(nodes.select("node", "first_id"), "node")
    same = (column(rows, node) == wanted["node"]) & column(rows, key).eqNullSafe(wanted["first_id"])
    texts = cut_lineage(rows.join(wanted, same).select(wanted["node"], column(rows, "text").alias("text")))
    components = _linked_components(members, texts, _similar(documents, rarities, least), _differences(documents, rarities, least), least)

    labelled = nodes.select("node", "first_id", "copies").join(components, "node", "left")
    labelled = cut_lineage(labelled.withColumn("component", F.coalesce("component", "node")))
    classes = labelled.groupBy("component").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"), F.min_by("node", F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("class_node")
    )
    of_node = cut_lineage(labelled.join(classes, "component").select(F.col("node").alias(node), "class_id", "class_size", "class_node"))
    found = rows.join(of_node, node)
    kept = column(found, key).eqNullSafe(F.col("class_id")) & (F.col(node) == F.col("class_node"))
    return found.withColumn("kept", kept).select(*columns_except(found, [node, "class_node"]), "kept")
