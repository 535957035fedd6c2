"""Token counts of texts without encoding them.

The distinct pre-tokens of a slice of texts are put in a trie. The best unigram score and its number of pieces are
computed once per node, so pre-tokens with a common prefix share that work, and the node where a pre-token ends holds
its count. A text has the sum of the counts of its pre-tokens.

Defined cases: NULL has no tokens and no pre-tokens. Empty text, like any text, is encoded with one leading space and has
one token. A character missing from the vocabulary counts as its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.lattice import SLICE_BYTES, SPACE, Lattice, Vocabulary, independent_parts
from starlens.llm.text_arrays import by_slices

_TYPE = pa.struct([("n_tokens", pa.int64()), ("n_pre_tokens", pa.int64())])


def count_tokens(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    text, code, distinct = independent_parts(texts, vocabulary.joined)
    lattice = Lattice.build(distinct, vocabulary)
    counts = lattice.forward(shortest=True)[1][lattice.trie.ends]
    there = pc.is_valid(texts).to_numpy(zero_copy_only=False)
    sums = np.bincount(text, weights=counts[code], minlength=len(texts)).astype(np.int64) * there
    begins = pc.starts_with(distinct, SPACE).to_numpy(zero_copy_only=False)[code]
    return pa.StructArray.from_arrays([pa.array(sums), pa.array(np.bincount(text[begins], minlength=len(texts)) * there)],
                                      fields=list(_TYPE))


def token_counts(spark: SparkSession, text: Column | str, model_file: str) -> Column:
    """A struct (``n_tokens``, ``n_pre_tokens``) for each text under the vocabulary in ``model_file``.

    The vocabulary, a fixed table of some MB, is sent to each executor once.
    """
    shared = spark.sparkContext.broadcast(Vocabulary.load(model_file))

    def work(texts: pa.Array) -> pa.Array:
        return by_slices(texts, _TYPE, lambda part: count_tokens(part, shared.value), SLICE_BYTES)

    work.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(work, T.StructType([T.StructField(f.name, T.LongType()) for f in _TYPE]))(text)
