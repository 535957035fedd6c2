"""Vectorised text helpers shared by the Arrow functions of this package.

Texts arrive in Arrow batches of up to 64 MB. Every function here works on slices of a few MB, so the
working arrays of a Python worker stay small however long or many the texts of a batch are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words in a text, as a JVM expression; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``max_bytes``; one longer text makes a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes + 16) // max_bytes
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, np.int64)
    for start, end in zip(starts, np.r_[starts[1:], len(texts)]):
        yield texts.slice(int(start), int(end - start))


def by_slices(texts: pa.Array, kind: pa.DataType, work: Callable[[pa.Array], pa.Array],
              max_bytes: int = SLICE_BYTES) -> pa.Array:
    """Apply ``work`` to each slice and put the results together; no rows give an empty array of ``kind``."""
    done = [work(part).cast(kind) for part in slices(texts, max_bytes)]
    return pa.concat_arrays(done) if done else pa.array([], kind)


@dataclass
class Words:
    """The words of some texts in order: text number and code of each, and the distinct words by code."""

    n_texts: int
    text: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a value per word over each text."""
        return np.bincount(self.text, weights=values, minlength=self.n_texts).astype(np.int64)


def words(texts: pa.Array) -> Words:
    """Split texts at white space. NULL, like empty text, has no words."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    coded = split.flatten().dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts), dtype=np.int64), counts)
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        real = code != blank
        text, code = text[real], code[real]
    return Words(len(texts), text, code, coded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 from scrambled 64-bit numbers."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def string_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every batch and process."""
    import pandas as pd

    return mix(pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False))
