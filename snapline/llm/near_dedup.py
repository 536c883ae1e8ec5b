"""Classes of documents that are exact or near copies of each other.

Two texts are near copies if the weighted Jaccard similarity of their five-word
shingles (shared occurrences over all occurrences) is at least 0.8.  BagMinHash
signatures find the candidates: each shingle starts a Poisson process for every
doubling of its count, and a signature keeps the earliest event in each of its
places, so that two texts agree in a place with the probability of their
similarity.  Texts that agree in a whole band meet, and their similarity is
then computed exactly.  Where a band holds several classes, the texts still apart are
joined on their rarest shingles, which finds all near copies among them.  How far their
signatures agree rules out most of these pairs before their texts are fetched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.llm.components import components
from snapline.llm.tables import NO_ID, documents, id_or_last, stored
from snapline.llm.words import Words, blocks, mix, shingles, words

SHINGLE = 5
SIMILARITY = 0.8
# Texts at the threshold miss each other in all 24 bands once in 14,000 times.
BANDS = 24
BAND_PLACES = 5
ROUNDS = 2
# Of texts at the threshold, one pair in ten million agrees in fewer of 120 places than this share.
LEAST_AGREEMENT = 0.6
HOLDERS = 2000      # texts sharing a shingle that one task pairs with others


def _bags(w: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of each text's distinct shingles."""
    keys, offsets = shingles(w, size)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][:len(keys)])
    return text[first], keys[first], np.diff(np.r_[first, len(keys)])


def bag_signatures(text: np.ndarray, keys: np.ndarray, counts: np.ndarray, texts: int, places: int) -> np.ndarray:
    """Earliest event time in each place of each text's signature; infinite without shingles.

    A count is covered by the intervals (0, 1], (1, 2], (2, 4], (4, 8] and so on, each
    with a process of its own whose rate is the interval's length.  Its events lie
    somewhere in the interval, and those above the count are left out.
    """
    times = np.full(texts * places, np.inf)
    levels = np.frexp(counts - 0.5)[1] + 1  # 1, 2, 3, 3, 4, ... intervals
    levels[counts == 1] = 1
    cell = np.repeat(np.arange(len(keys)), levels)
    level = np.arange(len(cell)) - np.repeat(np.cumsum(levels) - levels, levels)
    length = np.where(level == 0, 1, 2.0 ** (level - 1))
    below = np.where(level == 0, 0, length)
    seed = mix(keys[cell] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    owner, room = text[cell], (counts[cell] - below) / length
    size = np.bincount(text, counts, texts)
    until = (np.log(places) + 3) / np.maximum(size, 1)  # leaves a place empty in one text of twenty
    todo = size > 0
    while todo.any():
        live = np.flatnonzero(todo[owner])
        now, drawn, width = np.zeros(len(live)), 0, 1
        while len(live):
            turn = np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            random = mix(seed[live][:, None] + turn)
            waits = -np.log((random >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
            waits /= (length[live] * places)[:, None]
            waits[:, 0] += now
            at = np.cumsum(waits, axis=1)
            spot = mix(random)
            inside = (at < until[owner[live]][:, None]) & ((spot & np.uint64(0xFFFFFFFF)) * 2.0**-32 < room[live][:, None])
            where = owner[live][:, None] * places + ((spot >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(times, where[inside], at[inside])
            now = at[:, -1]
            stay = now < until[owner[live]]
            live, now, drawn, width = live[stay], now[stay], drawn + width, min(2 * drawn + 1, 64)
        todo &= np.isinf(times.reshape(texts, places)).any(axis=1)
        until = until * 2
    # Fewer digits than computed, so that machines whose logarithms differ in the last one agree.
    return times.reshape(texts, places).astype(np.float32)


def _bands(bands: int, places: int, size: int):
    """Each text's band hashes, followed by one byte of every place of its signature, eight to a number."""
    width = bands - (-bands * places // 8)

    def run(texts: pa.Array) -> pa.Array:
        out, known = [np.zeros((0, width), np.int64)], [np.zeros(0, bool)]
        for start, stop in blocks(texts):
            text, keys, counts = _bags(words(texts.slice(start, stop - start)), size)
            found = bag_signatures(text, keys, counts, stop - start, bands * places)
            parts = found.view(np.uint32).astype(np.uint64).reshape(-1, bands, places)
            band = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
            for i in range(places):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
            sketch = np.zeros((stop - start, 8 * (width - bands)), np.uint8)
            sketch[:, :bands * places] = mix(parts.reshape(stop - start, -1)) & np.uint64(0xFF)
            out.append(np.hstack([band.view(np.int64), sketch.view(np.int64)]))
            known.append(np.isfinite(found[:, 0]))
        rows, has = np.concatenate(out), np.concatenate(known)
        ends = np.concatenate([[0], np.cumsum(has * width)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows[has].ravel()), mask=pa.array(~has))
    return run


def _agreement(places: int):
    """Share of the places in which two signatures agree, from their bytes."""
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (x.flatten().to_numpy().astype(np.int64).reshape(len(x), -1).view(np.uint8)[:, :places] for x in (left, right))
        return pa.array((a == b).mean(axis=1) if len(a) else np.zeros(0))
    return run


def _similarity(size: int):
    """Weighted Jaccard similarity of the shingles of two text columns."""
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for start, stop in blocks(left):
            n = stop - start
            a, b = (_bags(words(x.slice(start, n)), size) for x in (left, right))
            total = np.bincount(a[0], a[2], n) + np.bincount(b[0], b[2], n)
            text, keys, counts = map(np.concatenate, zip(a, b))
            order = np.lexsort((keys, text))
            text, keys, counts = text[order], keys[order], counts[order]
            same = np.flatnonzero((keys[1:] == keys[:-1]) & (text[1:] == text[:-1]))
            shared = np.bincount(text[same], np.minimum(counts[same], counts[same + 1]), n)
            out.append(shared / np.maximum(total - shared, 1))
        return pa.array(np.concatenate(out) if out else np.zeros(0))
    return run


def _occurrences(size: int):
    """A hash for every occurrence of a shingle, so that the texts' bags become sets."""
    def run(texts: pa.Array) -> pa.Array:
        out, ends = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for start, stop in blocks(texts):
            text, keys, counts = _bags(words(texts.slice(start, stop - start)), size)
            turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            out.append(mix(np.repeat(keys, counts) + turn.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)).view(np.int64))
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(text, counts, stop - start).astype(np.int64)))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(out)))
    return run


def text_key():
    """Texts are the nodes: exact copies are one node from the start."""
    return F.unhex(F.md5("text"))


def _verified(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    score = F.arrow_udf(_similarity(size), "double")
    return stored(pairs.join(texts.withColumnsRenamed({"node": "a", "text": "text_a"}), "a")
                  .join(texts.withColumnsRenamed({"node": "b", "text": "text_b"}), "b")
                  .select("a", "b", score("text_a", "text_b").alias("similarity")), "near-pairs").filter(
                      F.col("similarity") >= similarity)


def _with_centres(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Pairs (a, b) of each band's centre and the texts there that are not yet linked to it.

    The centre is the text that meets most others over all its bands; once there are
    roots, it is chosen among the texts that the first centre did not link.
    """
    best = F.max(F.struct("company", "node", "root")).alias("best")
    if roots is None:
        rows = members.withColumn("root", F.col("node"))
        free = rows
    else:
        rows = stored(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "near-rooted")
        first = stored(rows.groupBy("band").agg(best).select("band", F.col("best.root").alias("linked")), "near-linked")
        free = rows.join(first, "band").filter("root != linked")
    centres = stored(free.groupBy("band").agg(best)
                     .select("band", F.col("best.node").alias("centre"), F.col("best.root").alias("centre_root")),
                     "near-centres")
    return (rows.join(centres, "band").filter("root != centre_root")
            .select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct())


def _still_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, root) of the texts in bands where the rounds can have left two texts uncompared."""
    rows = stored(members.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root")), "near-rooted")
    mixed = (rows.groupBy("band").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
             .filter((F.col("size") > ROUNDS + 1) & (F.col("low") != F.col("high"))).select("band"))
    return stored(rows.join(mixed, "band").select("node", "root").distinct(), "near-apart")


def _rare_pairs(apart: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Pairs (a, b) with different roots, among them all whose similarity is high enough.

    Each text's shingles are put in one common order, the rarest first.  After the first
    one that two texts share, the shorter rest must still hold all other shared ones.
    So it stands near the front of both, and what a whole family shares seldom counts.
    Shingles held by exactly the same texts, such as those of one passage, stand side by
    side and join as one.
    """
    split = F.arrow_udf(_occurrences(size), "array<long>")
    held = stored(apart.join(texts, "node").select("node", "root", split("text").alias("held")), "near-held")
    each = held.select("node", "root", F.size("held").alias("total"), F.explode("held").alias("shingle"))
    lists = each.groupBy("shingle").agg(F.struct(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("node")).alias("who")).alias("holders"))
    groups = each.join(lists, "shingle").groupBy("node", "root", "total", "holders").agg(F.count("*").alias("weight"))
    place = F.sum("weight").over(Window.partitionBy("node").orderBy("holders")) - F.col("weight") + 1
    # Of two near copies, the longer shares this part of its shingles at least, and the shorter ``half`` of both together.
    half, slack = similarity / (1 + similarity), 1e-6
    front = stored(groups.withColumn("place", place)
                   .filter((F.col("holders.texts") > 1) & (F.col("place") <= F.col("total") * (1 - similarity) + 1 + slack))
                   .select("holders", "node", "root", "total", "place"), "near-front")
    # A group that many texts hold is dealt to several tasks by the shorter text.
    parts = F.ceil(F.col("holders.texts") / HOLDERS)
    short = (front.filter(F.col("place") <= F.col("total") * (1 - 2 * half) + 1 + slack)
             .select("holders", F.pmod(F.xxhash64("node"), parts).alias("part"),
                     *[F.col(c).alias(f"{c}_a") for c in ("node", "root", "total", "place")]))
    long = front.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    rest = F.least(F.col("total_a") - F.col("place_a"), F.col("total") - F.col("place")) + 1
    return stored(short.join(long, ["holders", "part"])
                  .filter((F.col("root_a") != F.col("root")) & (F.col("total_a") <= F.col("total"))
                          & (rest + slack >= (F.col("total_a") + F.col("total")) * half))
                  .select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")).distinct(), "near-rare")


def _agreeing(pairs: DataFrame, nodes: DataFrame, places: int) -> DataFrame:
    """The pairs whose signatures agree often enough for near copies."""
    agree = F.arrow_udf(_agreement(places), "double")
    sketches = nodes.select("node", "sketch")
    return stored(pairs.join(sketches.withColumnsRenamed({"node": "a", "sketch": "of_a"}), "a")
                  .join(sketches.withColumnsRenamed({"node": "b", "sketch": "of_b"}), "b")
                  .select("a", "b", agree("of_a", "of_b").alias("agreement")), "near-agreeing"
                  ).filter(F.col("agreement") >= LEAST_AGREEMENT).select("a", "b")


def text_classes(docs: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE,
                 bands: int = BANDS, places: int = BAND_PLACES) -> DataFrame:
    """(text_key, class_id, first) for every distinct text with words.

    Classes are the connected components of near copies, named by their smallest
    doc_id; ``first`` marks the text that has it.  A text of fewer than ``size`` words,
    but not none, has one shingle of all its words.

    Exact copies are merged first.  Then every text is compared with one centre in each
    band that it shares, and in a second round those still apart with another.  Copies
    vary one original, which meets more of them than they meet each other, so it becomes
    the centre and most classes are whole after few comparisons.  Last, the texts of
    bands that still hold several classes are compared wherever they can be near copies.
    """
    signed = F.arrow_udf(_bands(bands, places, size), "array<long>")
    nodes = stored(docs.select(text_key().alias("node"), id_or_last().alias("id"), signed("text").alias("bands"))
                   .groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
                   .select("node", "id", F.slice("bands", 1, bands).alias("bands"),
                           F.expr(f"slice(bands, {bands + 1}, size(bands) - {bands})").alias("sketch")),
                   "near-nodes").filter("bands is not null")
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    sizes = stored(keyed.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1"), "near-bands")
    shared = stored(keyed.join(sizes, "band"), "near-shared")
    company = stored(shared.groupBy("node").agg(F.sum("size").alias("company")), "near-company")
    wanted = company.join(nodes.select("node", "id"), "node").select("node", "id")
    texts = stored(docs.select(text_key().alias("node"), id_or_last().alias("id"), "text")
                   .join(wanted, ["node", "id"]).select("node", "text").dropDuplicates(["node"]), "near-texts")
    members = stored(shared.select("band", "node").join(company, "node"), "near-members")
    links = roots = None
    for _ in range(ROUNDS):
        found = _verified(_with_centres(members, roots), texts, size, similarity)
        if roots is not None and found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        roots = components(links)
    rare = _rare_pairs(_still_apart(members, roots), texts, size, similarity)
    late = _verified(_agreeing(rare, nodes, bands * places), texts, size, similarity)
    if not late.isEmpty():
        roots = components(links.unionByName(late))
    classes = nodes.select("node", "id").join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    name = F.min(F.struct("id", "node")).alias("name")
    return stored(classes.join(classes.groupBy("root").agg(name), "root")
                  .select(F.col("node").alias("text_key"), F.col("name.id").alias("class_id"),
                          (F.col("name.node") == F.col("node")).alias("first")), "near-classes")


def _class_id():
    return F.nullif(F.coalesce("class_id", "doc_id"), F.lit(NO_ID)).alias("class_id")


def drop_copies(docs: DataFrame, **how) -> DataFrame:
    """The rows of one document of each class, the one with the smallest doc_id.

    Null and wordless texts are copies of nothing and stay.  Rows that repeat both
    doc_id and text are one document, so they stay or go together.  All columns stay.
    """
    classes = text_classes(docs, **how).withColumnsRenamed({"class_id": "of_class", "first": "is_first"})
    rows = docs.select(F.struct("*").alias("doc"), text_key().alias("text_key"))
    kept = F.expr("of_class is null or (is_first and coalesce(doc.doc_id, %dL) = of_class)" % NO_ID)
    return rows.join(classes, "text_key", "left").filter(kept).select("doc.*")


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the class of near copies it belongs to, named by its smallest doc_id.

    Null and wordless texts are copies of nothing: their class is their own doc_id.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    return (docs.select("doc_id", text_key().alias("text_key"))
            .join(text_classes(docs), "text_key", "left").select("doc_id", _class_id()))
