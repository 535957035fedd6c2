"""Near-duplicate documents by weighted similarity of their word shingles.

A text is the multiset of its runs of five words. Two texts are near-duplicates when the overlap of their multisets is
at least 0.8 of their union. Groups are the connected texts: a copy of a copy belongs to the same group.

1. Equal texts are collapsed to one, so a text copied a million times costs no more than one.
2. Each text gets a BagMinHash signature. Every shingle is the source of a Poisson process over signature places
   and weight levels, which are split by halves so that one level more costs little. A place holds the earliest point
   that falls on it below the shingle's weight. Two signatures agree in a place with a probability equal to
   the weighted similarity. Points are made in order of time and only as far as any place can still be improved.
3. Signatures are cut into bands; texts that agree in a band share a bucket. The texts of a bucket are sorted by the places
   that follow the band, so that texts alike stand close together, and each is compared with those up to ``NEIGHBOURS``
   before and after it. A bucket of any size is thus worked off in one pass, by as many tasks as it needs.
4. In each bucket a text names the texts whose signatures agree most with its own. Only these pairs are verified, on the
   texts themselves, so a large group costs a few comparisons a text and not one for every pair.
5. Links are contracted to groups by joins; no group is ever gathered anywhere.
6. Buckets where a pair was left out, and whose texts are not one group by now, are compared in full: every text with all texts
   of other groups, in tiles of bounded size. A tile verifies its pairs itself and returns only links that join two groups, so it
   makes fewer rows than it has texts, however many of its pairs are likely.

Defined cases: texts without a word, NULL included, are equal to each other. Texts of fewer than five words are one
shingle. Case (A-Z) does not matter. The group's id is the largest document id in it; NULL ids count as smallest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.exact_duplicates import digest, normalised
from starlens.llm.text_arrays import by_slices, mix, slices, string_hashes, uniform, words
from starlens.operators.graph import connected
from starlens.session import pin

SHINGLE = 5
SIMILARITY = 0.8
#: 20 bands of 7 places: a pair of similarity 0.8 misses all of them once in a hundred times, one of 0.5 shares one in seven.
BANDS, ROWS = 20, 7
PLACES = BANDS * ROWS
#: Pairs estimated below this are not verified. Estimates from 140 places are off by 0.034 at 0.8; this lies 3.5 times that away.
MAYBE = SIMILARITY - 0.12
#: Texts before and after each one in the sorted bucket that it is compared with.
NEIGHBOURS = 128
#: Texts that each text names in a bucket, the most alike first.
NAMED = 2
#: Bytes of text on each side of a tile when a bucket is compared in full.
TILE = 8 << 20

_SIGNATURE = pa.list_(pa.int16())
_ELEMENT_BITS = np.uint64(44)


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of each distinct shingle. The hash has 44 bits, which leaves room for the text number."""
    found = words(texts)
    word = string_hashes(found.distinct)[found.code]
    length = np.bincount(found.text, minlength=found.n_texts)
    first = np.cumsum(length) - length
    place = np.arange(len(word)) - first[found.text]
    # A run starts at each word that has enough words behind it, and at the first word of short texts.
    starts = np.flatnonzero((place + size <= length[found.text]) | (place == 0))
    left = length[found.text[starts]] - place[starts]
    value = np.zeros(len(starts), np.uint64)
    for i in range(size):
        there = np.minimum(starts + i, len(word) - 1)
        value = mix(value + np.where(i < left, word[there], np.uint64(0)) + np.uint64(i + 1))
    key = found.text[starts].astype(np.uint64) << _ELEMENT_BITS | value >> (np.uint64(64) - _ELEMENT_BITS)
    key.sort()
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    weight = np.diff(np.r_[new, len(key)])
    key = key[new]
    return (key >> _ELEMENT_BITS).astype(np.int64), key & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1)), weight


def _earliest(n_texts: int, text: np.ndarray, element: np.ndarray, weight: np.ndarray, until: np.ndarray,
              places: int) -> np.ndarray:
    """Earliest point on each place of each text among the points before time ``until`` of the text."""
    times = np.full(n_texts * places, np.inf)
    low, width = 0, 1
    while len(text):
        # One process for the weight levels from ``low`` to ``low + width``; each level brings a point per unit of time and place.
        seed = mix(element + np.uint64(low * 0x9E3779B97F4A7C15 % 2**64))
        at, owner, own_weight, step = np.zeros(len(text)), text, weight, 0
        while len(owner):
            drawn = mix(seed + np.uint64((step + 1) * 0xD1B54A32D192ED03 % 2**64))
            at = at - np.log(uniform(drawn)) / (places * width)
            live = np.flatnonzero(at < until[owner])
            seed, at, owner, own_weight, drawn = seed[live], at[live], owner[live], own_weight[live], mix(drawn[live])
            level = low + (drawn >> np.uint64(40)).astype(np.int64) % width
            counted = level < own_weight
            place = (drawn % np.uint64(places)).astype(np.int64)
            np.minimum.at(times, (owner * places + place)[counted], at[counted])
            step += 1
        low, width = low + width, max(1, low + width)
        more = weight > low
        text, element, weight = text[more], element[more], weight[more]
    return times.reshape(n_texts, places)


def signatures(texts: pa.Array, places: int = PLACES, size: int = SHINGLE) -> pa.Array:
    """A BagMinHash signature for each text, 16 bits a place; texts without words get an empty one."""
    text, element, weight = _shingles(texts, size)
    total = np.bincount(text, weights=weight, minlength=len(texts))
    filled = total > 0
    times = np.full((len(texts), places), np.inf)
    until = np.where(filled, (math.log(places) + 3) / np.maximum(total, 1), 0)
    open_texts = filled.copy()
    while open_texts.any():
        mine = open_texts[text]
        found = _earliest(len(texts), text[mine], element[mine], weight[mine], until, places)
        times[open_texts] = found[open_texts]
        # Later points cannot come before those found, so a text is done once all its places have one.
        open_texts &= np.isinf(times).any(axis=1)
        until *= 2
    values = (mix(times[filled].reshape(-1).view(np.uint64)) >> np.uint64(48)).astype(np.uint16).view(np.int16)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(filled * places)].astype(np.int32)), pa.array(values))


@F.arrow_udf(T.ArrayType(T.ShortType()))
def signature(texts: pa.Array) -> pa.Array:
    return by_slices(texts, _SIGNATURE, signatures)


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of each pair of texts."""
    found = []
    for texts in (left, right):
        text, element, weight = _shingles(texts, SHINGLE)
        found.append((text.astype(np.uint64) << _ELEMENT_BITS | element, weight, np.bincount(text, weight, len(texts))))
    (a, a_weight, a_total), (b, b_weight, b_total) = found
    both, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.bincount((both >> _ELEMENT_BITS).astype(np.int64), np.minimum(a_weight[in_a], b_weight[in_b]), len(left))
    return common / np.maximum(a_total + b_total - common, 1)


@F.arrow_udf(T.DoubleType())
def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    done, at = [np.zeros(0)], 0
    for part in slices(left):
        done.append(overlaps(part, right.slice(at, len(part))))
        at += len(part)
    return pa.array(np.concatenate(done))


_FOUND = "a bigint, b bigint, unfinished bigint"


def _buckets(sig: DataFrame) -> DataFrame:
    """(``bucket``, ``node``, ``band``) for each band that a text shares with some other."""
    bands = [F.xxhash64(F.lit(b), F.slice("signature", b * ROWS + 1, ROWS)) for b in range(BANDS)]
    members = pin(sig.select("node", F.posexplode(F.array(*bands)).alias("band", "bucket")))
    return members.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"), "bucket")


def _pairs_found(a: np.ndarray, b: np.ndarray, unfinished: np.ndarray) -> pa.RecordBatch:
    """Rows of pairs, the smaller node first, and rows of buckets in which pairs were left out."""
    none, blank = pa.nulls(len(unfinished), pa.int64()), pa.nulls(len(a), pa.int64())
    columns = [(np.minimum(a, b), none), (np.maximum(a, b), none), (blank, unfinished)]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64())]) for x, y in columns],
                                      names=["a", "b", "unfinished"])


def _most_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted members: the pairs of each text with those neighbours in its bucket that agree most with it.

    Buckets are unfinished where they have more texts than that, or may go on in another task.
    """
    old = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, PLACES), np.int16))
    for batch in batches:
        new = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).flatten().to_numpy().reshape(-1, PLACES)
        bucket, node, places = map(np.concatenate, zip(old, new))
        pairs, unfinished = [], [] if len(old[0]) else [bucket[:1]]
        for step in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
            at = np.flatnonzero(bucket[:-step] == bucket[step:])
            if not len(at):
                break
            if step == NEIGHBOURS:
                unfinished.append(bucket[at])
            at = at[at + step >= len(old[0])]
            agree = (places[at] == places[at + step]).mean(axis=1)
            likely = agree >= MAYBE
            pairs.append((at[likely], at[likely] + step, agree[likely]))
        old = bucket[-NEIGHBOURS:], node[-NEIGHBOURS:], places[-NEIGHBOURS:]
        a = b = np.zeros(0, np.int64)
        if pairs:
            a, b, agree = map(np.concatenate, zip(*pairs))
            a, b, agree = np.r_[a, b], np.r_[b, a], np.r_[agree, agree]
            order = np.lexsort((node[b], -agree, a))
            a, b = a[order], b[order]
            named = np.arange(len(a)) - np.searchsorted(a, a) < NAMED
            unfinished.append(bucket[a[~named]])
            a, b = node[a[named]], node[b[named]]
        yield _pairs_found(a, b, np.unique(np.concatenate([*unfinished, bucket[:0]])))
    yield _pairs_found(old[1][:0], old[1][:0], old[0][-1:])


def _first_pairs(sig: DataFrame, buckets: DataFrame) -> DataFrame:
    """Likely pairs (``a``, ``b``) among neighbours, and the buckets that are ``unfinished``."""
    rest = F.concat(F.slice("signature", (F.col("band") + 1) * ROWS + 1, F.lit(PLACES)), F.slice("signature", F.lit(1), F.col("band") * ROWS))
    members = buckets.join(sig, "node").select("bucket", rest.alias("rest"), "node", "signature")
    # The range partitioning cuts also a bucket that holds a large share of all texts.
    ordered = members.repartitionByRange("bucket", "rest").sortWithinPartitions("bucket", "rest")
    return ordered.select("bucket", "node", "signature").mapInArrow(_most_alike, _FOUND)


def _weighted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of each distinct shingle, for texts of any total size."""
    parts, at = [], 0
    for part in slices(texts):
        text, element, weight = _shingles(part, SHINGLE)
        parts.append((text + at, element, weight))
        at += len(part)
    return tuple(map(np.concatenate, zip(*parts)))


def joining_pairs(asking: pa.Table, there: pa.Table) -> pa.Table:
    """Pairs (``a``, ``b``) of similar texts that join the groups of a tile: one for each two groups that become one.

    The last columns of both sides are ``band``, ``node``, ``root``, ``signature`` and ``text``. Only texts that share no band
    before this one are compared, as the others meet in the bucket of that band.
    """
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(asking) and len(there):
        (node, group, x, texts), (other, other_group, y, other_texts) = (
            (node.to_numpy(), root.to_numpy().copy(), signature.combine_chunks().flatten().to_numpy().reshape(-1, PLACES), text.combine_chunks())
            for *_, node, root, signature, text in (asking.columns, there.columns))
        band = asking.column("band")[0].as_py()
        (text, element, weight), (other_text, other_element, other_weight) = _weighted(texts), _weighted(other_texts)
        distinct, code = np.unique(np.r_[element, other_element], return_inverse=True)
        code, other_code = code[:len(element)], code[len(element):]
        start, other_start = np.searchsorted(text, np.arange(len(node) + 1)), np.searchsorted(other_text, np.arange(len(other) + 1))
        total = np.add.reduceat(other_weight, other_start[:-1])
        mine = np.zeros(len(distinct), np.int64)
        for i in range(len(node)):
            at = np.flatnonzero(other_group != group[i])
            same = y[at] == x[i]
            likely = np.flatnonzero(same.mean(axis=1) >= MAYBE)
            met = same[likely, :band * ROWS].reshape(len(likely), band, ROWS).all(axis=2).any(axis=1)
            at = at[likely[~met]]
            if not len(at):
                continue
            own = slice(start[i], start[i + 1])
            length = other_start[at + 1] - other_start[at]
            first = np.cumsum(length) - length
            theirs = np.arange(length.sum()) + np.repeat(other_start[at] - first, length)
            mine[code[own]] = weight[own]
            common = np.add.reduceat(np.minimum(mine[other_code[theirs]], other_weight[theirs]), first)
            mine[code[own]] = 0
            at = at[common / (weight[own].sum() + total[at] - common) >= SIMILARITY]
            joined, one = np.unique(other_group[at], return_index=True)
            links.append((np.full(len(one), node[i]), other[at[one]]))
            for groups in (group, other_group):
                groups[np.isin(groups, joined)] = group[i]
    a, b = map(np.concatenate, zip(*links))
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _links_between(members: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Similar pairs (``a``, ``b``) that join groups which have texts in the same bucket of ``members``.

    A pair of different groups has a text outside the largest group of its bucket, so only those texts ask.
    """
    sizes = texts.select("node", (F.octet_length("text") + 2 * PLACES).alias("size")).distinct()
    members = pin(members.join(roots, "node", "left").join(sizes, "node").select("bucket", "band", "node", F.coalesce("root", "node").alias("root"), "size"))
    groups = members.groupBy("bucket", "root").agg(F.sum("size").alias("n"))
    mixed = groups.groupBy("bucket").agg(F.max_by("root", "n").alias("main"), F.sum("n").alias("there"), (F.sum("n") - F.max("n")).alias("asking"))
    tiles = [F.ceil(F.col(side) / TILE).alias(side) for side in ("asking", "there")]
    members = members.join(mixed.where("asking > 0").select("bucket", "main", *tiles), "bucket").join(texts, "node")
    own = lambda side: F.pmod(F.xxhash64("node"), F.col(side)).alias(side)
    every = lambda side: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(side) - 1)).alias(side)
    key, rest = ["bucket", "asking", "there"], ["band", "node", "root", "signature", "text"]
    asking = members.where("root != main").select("bucket", own("asking"), every("there"), *rest)
    there = members.select("bucket", every("asking"), own("there"), *rest).toDF(*[f"_{name}" for name in key + rest])
    return asking.groupBy(*key).cogroup(there.groupBy(*[f"_{name}" for name in key])).applyInArrow(joining_pairs, "a bigint, b bigint")


def _texts_of(asked: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """(``node``, ``signature``, ``text``) of the nodes in ``asked``."""
    wanted = asked.distinct().join(nodes, "node").select("node", "signature", F.col("digest").alias("_digest"), F.col("last.doc_id").alias("_id"))
    return texts.join(wanted, (F.unhex(F.sha2("text", 256)) == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id"))).select(
        "node", "signature", "text")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar."""
    texts = texts.select("node", "text")
    compared = pairs.join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "other"), "b")
    return compared.where(overlap("text", "other") >= SIMILARITY).select("a", "b")


def linked(sig: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """(``node``, ``root``) of each text (``node``, ``signature``) that is similar to some other; linked texts share a root."""
    buckets = _buckets(sig)
    found = pin(_first_pairs(sig, buckets))
    pairs = pin(found.where("a IS NOT NULL").select("a", "b").distinct())
    unfinished = found.where("unfinished IS NOT NULL").select(F.col("unfinished").alias("bucket")).distinct()
    crowded = pin(buckets.join(unfinished, "bucket"))
    # The texts are fetched once for both comparisons, as this moves all of them.
    texts = pin(_texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(crowded.select("node")), nodes, texts))
    links = pin(_verified(pairs, texts))
    roots = connected(links)
    more = pin(_links_between(crowded, texts, roots))
    return roots if more.isEmpty() else connected(links.unionByName(more))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``class_id``, ``class_size``, ``kept`` and ``repeats``.

    ``class_id`` is the largest id of the group, and the row that has it is ``kept``. ``repeats`` is the number of rows that
    share id and text with that one, all of them marked; :func:`starlens.llm.exact_duplicates.keep_rows` leaves one.
    """
    text = normalised(F.col(text_col))
    rows = pin(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), digest(F.col(text_col)).alias("digest"),
                           signature(text).alias("signature")))
    ids = rows.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("repeats"), F.first("signature").alias("signature"))
    nodes = pin(ids.groupBy("digest").agg(F.max(F.struct("doc_id", "repeats")).alias("last"), F.sum("repeats").alias("n"),
                                          F.first("signature").alias("signature"))
                   .select("*", F.monotonically_increasing_id().alias("node")))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"))
    sig = nodes.where(F.size("signature") > 0).select("node", "signature")
    members = nodes.select("digest", "last", "n", "node", (F.size("signature") == 0).alias("blank")).join(linked(sig, nodes, texts), "node", "left")
    # Nodes count from 0, so -1 is free for the group of all texts without a word.
    root = F.when(F.col("blank"), F.lit(-1)).otherwise(F.coalesce("root", "node"))
    members = pin(members.withColumn("root", root).drop("node", "blank"))
    classes = members.groupBy("root").agg(F.max(F.struct("last.doc_id", "digest")).alias("kept"), F.sum("n").alias("class_size"))
    members = members.join(classes, "root").select(
        F.col("digest").alias("_digest"), F.col("kept.doc_id").alias("class_id"), "class_size",
        (F.col("digest") == F.col("kept.digest")).alias("_keeps"), "last.repeats", F.col("last.doc_id").alias("_last"))
    return rows.select("doc_id", "digest").join(members, F.col("digest") == F.col("_digest")).select(
        "doc_id", "digest", "class_id", "class_size", (F.col("_keeps") & F.col("doc_id").eqNullSafe(F.col("_last"))).alias("kept"),
        "repeats")
