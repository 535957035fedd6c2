"""Sampled segmentations of texts into vocabulary pieces, and their decoding.

Each text gets one of its possible segmentations, drawn with the probability that the unigram scores give it. Forward
scores of all partial segmentations are summed over the lattice; then pieces are drawn from the end of each part to its
start. Random numbers depend only on the row's key, the place in the text and ``seed``, so a rerun, another
partitioning or a lost executor gives the same pieces. Decoding joins the pieces and returns the very text.

Defined cases: NULL text gives NULL pieces and decodes to NULL. Empty text is encoded as its leading space. A NULL key
works like any other key; rows with equal key and text get equal pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starlens.llm.lattice import SLICE_BYTES, Lattice, Vocabulary, independent_parts
from starlens.llm.text_arrays import mix, slices, uniform

_TYPE = pa.list_(pa.int32())
#: Odd numbers that spread places in a text and nodes of a path over all 64 bits.
_PLACE, _STEP = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03


def _draw(lattice: Lattice, ends: np.ndarray, seeds: np.ndarray, theta: float) -> tuple[np.ndarray, np.ndarray]:
    """Walk from ``ends`` to the root, choosing edges by chance; returns the edges in reading order and their number per walk."""
    lattice.score = lattice.score * theta
    total, _ = lattice.forward(shortest=False)
    node = np.repeat(np.arange(len(total)), np.diff(lattice.first))
    chance = np.exp(total[lattice.source] + lattice.score - total[node])
    upto = np.cumsum(chance)
    upto -= (upto - chance)[lattice.first[node]]
    upto[lattice.first[1:][np.diff(lattice.first) > 0] - 1] = 2.0  # rounding must not lead past a node's last edge
    walks, taken = [], []
    walk, at, step = np.arange(len(ends)), ends, 0
    while len(walk):
        chosen = uniform(mix(seeds[walk] + np.uint64(step * _STEP % 2**64)))
        edge = lattice.first[at]
        behind = np.flatnonzero(chosen >= upto[edge])
        while len(behind):
            edge[behind] += 1
            behind = behind[chosen[behind] >= upto[edge[behind]]]
        walks.append(walk)
        taken.append(edge)
        at = lattice.source[edge]
        walk, at, step = walk[at > 0], at[at > 0], step + 1
    counts = np.zeros(len(ends), np.int64)
    for walk in walks:
        counts[walk] += 1
    last, edges = np.cumsum(counts) - 1, np.empty(counts.sum(), np.int64)
    for step, (walk, edge) in enumerate(zip(walks, taken)):
        edges[last[walk] - step] = edge
    return edges, counts


def sample_pieces(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, theta: float) -> pa.Array:
    """Piece ids of one random segmentation for each text."""
    text, code, distinct = independent_parts(texts, vocabulary.joined)
    lattice = Lattice.build(distinct, vocabulary)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    seeds = mix(keys[text] + (np.arange(len(text)) - first[text]).astype(np.uint64) * np.uint64(_PLACE))
    edges, counts = _draw(lattice, lattice.trie.ends[code], seeds, theta)
    piece, size = lattice.piece[edges], lattice.size[edges]
    spelled = np.flatnonzero(piece < 0)
    ids = np.repeat(piece, size)
    if len(spelled):
        kinds, which = np.unique(piece[spelled], return_inverse=True)
        spelling = [np.frombuffer(chr(-1 - k).encode(), np.uint8) for k in kinds]
        ids[ids < 0] = vocabulary.byte_ids[np.concatenate([spelling[w] for w in which])]
    # Ids written before each edge, then before each part, then before each text.
    before = np.r_[0, np.cumsum(size)][np.r_[0, np.cumsum(counts)]][first]
    return pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(ids.astype(np.int32)), mask=pc.is_null(texts))


def sampled_pieces(spark: SparkSession, text: Column | str, key: Column | str, model_file: str, theta: float = 1.0,
                   seed: int = 0) -> Column:
    """An array of piece ids per text. Larger ``theta`` favours likely segmentations, 0 makes all equally likely."""
    shared = spark.sparkContext.broadcast(Vocabulary.load(model_file))

    def work(texts: pa.Array, keys: pa.Array) -> pa.Array:
        done, at = [], 0
        for part in slices(texts, SLICE_BYTES):
            own = keys.slice(at, len(part)).to_numpy(zero_copy_only=False).view(np.uint64)
            done.append(sample_pieces(part, own, shared.value, theta))
            at += len(part)
        return pa.concat_arrays(done) if done else pa.array([], _TYPE)

    work.__annotations__ = {"texts": pa.Array, "keys": pa.Array, "return": pa.Array}
    return F.arrow_udf(work, "array<int>")(text, F.xxhash64(F.lit(seed), key))


def decode_ids(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Join the pieces of each row and take off the leading space."""
    flat = vocabulary.surfaces.take(pieces.flatten())
    lengths = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
    sizes = pc.binary_length(flat).to_numpy(zero_copy_only=False)
    ends = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(lengths)]].astype(np.int32)
    # The surfaces lie one after another in memory, so a text is the stretch between its first and last piece.
    joined = pa.BinaryArray.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(ends), flat.buffers()[2]])
    return pc.if_else(pc.is_valid(pieces), pc.utf8_slice_codeunits(joined.cast(pa.string()), 1), None)


def decoded_text(spark: SparkSession, pieces: Column | str, model_file: str) -> Column:
    """The text that an array of piece ids stands for."""
    shared = spark.sparkContext.broadcast(Vocabulary.load(model_file))

    def work(pieces: pa.Array) -> pa.Array:
        return decode_ids(pieces, shared.value)

    work.__annotations__ = {"pieces": pa.Array, "return": pa.Array}
    return F.arrow_udf(work, "string")(pieces)
