"""Pack tokenised documents into as few sequences of a fixed size as possible.

1. Each text becomes its token ids and an end id. Only texts longer than a sequence are cut, so that all pieces but the
   first fill a sequence.
2. The histogram of piece lengths decides the packing; it has one number a length, however many documents there are.
   All patterns of two or three lengths that fill a sequence exactly are enumerated, and their repeat counts are fitted to
   the histogram by non-negative least squares. Rounded counts are taken as far as pieces last; what remains is packed by
   best fit, longest first.
3. The packing tells where the n-th piece of each length goes. Pieces are numbered by length inside the task that made
   them, and a small table of counts turns this into numbers over all tasks. No length, however common, meets in one task.

Defined cases: NULL text is empty text, which is the end id alone. Repeated rows and NULL ids are packed like any others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.byte_pairs import byte_pairs
from starlens.llm.text_arrays import slices
from starlens.session import pin

#: Texts encoded together; more of them share more words, but need more memory.
SLICE_BYTES = 4 << 20
#: Steps of the least-squares fit.
STEPS = 300

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>, part int, nth bigint"


# ---- the packing of a histogram ----------------------------------------------------------------
def patterns(size: int) -> np.ndarray:
    """All ways to fill a sequence with two or three lengths, longest first; a missing third is 0.

    Sequences of more than 1024 tokens take every second, third ... length as the shortest of three, so that the number of
    patterns grows with the size and not with its square.
    """
    short = np.r_[0, np.arange(1, size // 3 + 1, max(1, size // 1024))]
    found = []
    for c in short:
        b = np.arange(max(c, 1), (size - c) // 2 + 1)
        found.append(np.stack([size - c - b, b, np.full(len(b), c)], axis=1))
    return np.concatenate(found)


def fit_repeats(ways: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern, at least 0 times, so that the lengths used come closest to the histogram.

    Long pieces weigh more, as they are the harder ones to place later. Solved by accelerated projected gradient steps.
    """
    weight = np.arange(len(histogram)) / (len(histogram) - 1.0)
    weight[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        return sum(np.bincount(ways[:, i], x, len(histogram)) for i in range(3))

    def slope(miss: np.ndarray) -> np.ndarray:
        return (weight**2 * miss)[ways].sum(axis=1)

    probe = np.ones(len(ways))
    for _ in range(20):
        probe = slope(used(probe))
        largest = np.linalg.norm(probe)
        probe /= largest
    x = ahead = np.zeros(len(ways))
    momentum = 1.0
    for _ in range(STEPS):
        new = np.maximum(ahead - slope(used(ahead) - histogram) / (1.05 * largest), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    return x


def best_fit(histogram: np.ndarray) -> dict[tuple[tuple[int, int], ...], int]:
    """Sequences for all pieces, longest first, each into the fullest sequence that has room.

    Alike sequences are handled together: a key lists (length, copies), its value is the number of such sequences.
    """
    size = len(histogram) - 1
    room: list[dict[tuple, int]] = [defaultdict(int) for _ in range(size + 1)]
    for length in range(size, 0, -1):
        left = int(histogram[length])
        while left:
            space = next((s for s in range(length, size) if room[s]), size)
            if room[space]:
                contents, n = room[space].popitem()
            else:
                contents, n = (), left
            copies = min(space // length, left)
            filled = min(n, left // copies)
            if contents and n > filled:
                room[space][contents] += n - filled
            room[space - copies * length][(*contents, (length, copies))] += filled
            left -= filled * copies
    packed: dict[tuple, int] = defaultdict(int)
    for group in room:
        for contents, n in group.items():
            packed[contents] += n
    return packed


def plan(histogram: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first piece, first sequence, offset and copies a sequence.

    ``histogram[n]`` is the number of pieces of ``n`` tokens; the last entry is that of full sequences.
    """
    size, left = len(histogram) - 1, histogram.astype(np.int64)
    ways = patterns(size)
    ways = ways[((left[ways] > 0) | (ways == 0)).all(axis=1)]
    packed: dict[tuple, int] = defaultdict(int)
    if len(ways):
        # Rounding the running sum keeps the total, also where most patterns are wanted less than once.
        repeats = np.diff(np.floor(np.r_[0, np.cumsum(fit_repeats(ways, left.astype(float)))] + 0.5)).astype(np.int64)
        for i in np.flatnonzero(repeats):
            lengths, copies = np.unique(ways[i][ways[i] > 0], return_counts=True)
            n = min(int(repeats[i]), int((left[lengths] // copies).min()))
            if n:
                left[lengths] -= n * copies
                packed[tuple(zip(lengths.tolist(), copies.tolist()))] += n
    for contents, n in best_fit(left).items():
        packed[contents] += n
    rows, taken, sequence = [], np.zeros(size + 1, np.int64), 0
    for contents, n in packed.items():
        offset = 0
        for length, copies in contents:
            rows.append((length, taken[length], sequence, offset, copies))
            taken[length] += n * copies
            offset += length * copies
        sequence += n
    found = np.array(rows, np.int64).reshape(-1, 5)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


# ---- documents ---------------------------------------------------------------------------------
def _occurrence(values: np.ndarray) -> np.ndarray:
    """For each value how many equal ones stand before it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(values) else np.zeros(0, np.int64)
    found = np.empty(len(values), np.int64)
    found[order] = np.arange(len(values)) - np.repeat(first, np.diff(np.r_[first, len(values)]))
    return found


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The pieces of all documents with their token ids, written once.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``, ``ids``, and the task
    (``part``) that made the piece with the number of pieces of its length made there before (``nth``).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_pairs(definition.value), TaskContext.get().partitionId()
        made = np.zeros(size + 1, np.int64)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), SLICE_BYTES):
                ids, count = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(count), end_id)
                count = count + 1
                n = -(-count // size)
                doc = np.repeat(np.arange(len(texts)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                first = (count - size * (n - 1))[doc]
                length = np.where(piece == 0, first, size)
                start = np.where(piece == 0, 0, first + size * (piece - 1))
                nth = made[length] + _occurrence(length)
                made += np.bincount(length, minlength=size + 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(length), pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)].astype(np.int32)), pa.array(ids)),
                    pa.array(np.full(len(doc), part, np.int32)), pa.array(nth)], names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])
                at += len(texts)

    return pin(docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(work, _PIECES))


def place_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``length``, ``part`` and ``nth``; other columns pass through."""
    counts = pin(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    packing = pieces.sparkSession.sparkContext.broadcast(plan(histogram))

    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        rows = packing.value
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        row = rows[np.searchsorted(rows[:, 0] << 48 | rows[:, 1], length << 48 | number, side="right") - 1]
        number = number - row[:, 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + number // row[:, 4]), pa.array(row[:, 3] + number % row[:, 4] * length)],
                                          names=["sequence_id", "offset"])

    place.__annotations__ = {"lengths": pa.Array, "numbers": pa.Array, "return": pa.Array}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    placed = pieces.join(before, ["part", "length"]).withColumn(
        "_place", F.arrow_udf(place, "sequence_id bigint, offset bigint")("length", F.col("_before") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")], "_place.sequence_id", "_place.offset")
