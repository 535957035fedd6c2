"""Languages of the words of a text, also where a text switches between languages.

A linear-chain conditional random field labels each word. Its features are the beginnings and endings of words, the letter
groups inside them, and the word itself as an entry of a learned lexicon; all are hashed into one table of weights. Learned
transitions say how likely the language changes from one word to the next. Forward-backward gives the probability of every
language at every word. A text's language is the one with the largest sum over its words.

The model is fitted on a bounded sample of labelled texts: at most about ``DOCS_PER_LANGUAGE`` texts of each language and
``WORDS_PER_DOC`` neighbouring words of each. Pieces of different texts are joined to training lines, from which the field learns
switches. Labelling reads whole texts.

Defined cases: words without a letter are skipped. A text that is NULL or has no letters is ``und`` with score 0. Ties go to the
first language by name. Without any labelled text every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.text_arrays import WORD_PATTERN, by_slices, mix, words

DOCS_PER_LANGUAGE = 1000
WORDS_PER_DOC = 60
UNKNOWN = "und"

#: Size of the table of hashed features.
TABLE = 1 << 17
#: Longer slices let more texts advance together but take more memory.
_SLICE_BYTES = 4 << 20
_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                     ("spans", pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())])))])


def _letters(distinct: pa.Array) -> pa.Array:
    """Words in lower case without anything but letters."""
    return pc.utf8_lower(pc.replace_substring_regex(distinct, r"[^\p{L}]+", ""))


def _features(plain: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word number and hashed feature, for groups of two to four bytes with both word ends marked, and for whole words."""
    marked = pc.binary_join_element_wise("^", plain, "$", "")
    ends = np.frombuffer(marked.buffers()[1], np.int32)[:len(marked) + 1]
    data = np.frombuffer(marked.buffers()[2], np.uint8)[:ends[-1]].astype(np.uint64)
    word = np.repeat(np.arange(len(marked)), np.diff(ends))
    owners, values, group = [], [], data
    for n in range(2, 5):
        group = group[:-1] | data[n - 1:] << np.uint64(8 * (n - 1))
        inside = word[:len(group)] == word[n - 1:]
        owners.append(word[:len(group)][inside])
        values.append(mix(group[inside] + np.uint64(n << 40)))
    # The lexicon: a sum over all letters and their places names the word.
    place = (np.arange(len(data)) - ends[word]).astype(np.uint64)
    letters = mix(data | place << np.uint64(8)) >> np.uint64(12)
    owners.append(np.arange(len(marked)))
    values.append(mix(np.add.reduceat(letters, ends[:-1])))
    return np.concatenate(owners), (np.concatenate(values) % np.uint64(TABLE)).astype(np.int64)


@dataclass
class Field:
    """Languages by name, feature weights (``TABLE`` x languages) and transition weights (from x to)."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, n_words: int, owner: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """A positive factor for each word and language, from the features of the words."""
        scores = np.stack([np.bincount(owner, weights[feature], n_words) for weights in np.ascontiguousarray(self.weights.T)], axis=1)
        return np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30

    def marginals(self, emission: np.ndarray, first: np.ndarray, length: np.ndarray, changes: np.ndarray | None = None) -> np.ndarray:
        """Probabilities of the languages for each word. Sequence i has the ``length[i]`` words from ``first[i]`` on.

        The expected number of each transition in all sequences is added to ``changes``, if given.

        All sequences advance together, the longest first, so that those still running are always the first ones. The words
        are laid out by their place in the sequence, so each step works on neighbouring rows.
        """
        order = np.argsort(-length, kind="stable")
        running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
        starts = np.r_[0, np.cumsum(running)]
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        sequence = np.repeat(np.arange(len(length)), length)
        at = starts[np.arange(len(emission)) - first[sequence]] + rank[sequence]
        laid = np.empty_like(emission)
        laid[at] = emission
        step, ones = np.exp(self.transitions), np.ones((len(self.languages),) * 2)
        forward, state = np.empty_like(laid), None
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            state = laid[a:b] if state is None else laid[a:b] * (state[:b - a] @ step)
            state = state / (state @ ones)  # every column of the product is the row's sum
            forward[a:b] = state
        after = np.ones((len(order), len(ones)))
        before = np.r_[0, starts[:-2]][::-1]  # where the words just before those of a step are laid
        for a, b, previous in zip(starts[-2::-1].tolist(), starts[:0:-1].tolist(), before.tolist()):
            behind = after[:b - a]
            forward[a:b] *= behind
            ahead = laid[a:b] * behind
            behind[:] = ahead @ step.T
            if changes is not None and a:
                state = forward[previous:previous + b - a]
                changes += step * ((state / ((state * behind) @ ones)).T @ ahead)
            behind /= behind @ ones
        return (forward / (forward @ ones))[at]


def training_sample(docs: DataFrame, text_col: str, lang_col: str, docs_per_language: int = DOCS_PER_LANGUAGE,
                    words_per_doc: int = WORDS_PER_DOC) -> list[tuple[str, list[str]]]:
    """(language, neighbouring words) of a bounded sample of labelled texts, chosen by a hash of the text.

    Copies of a text count once, so that a text copied many times can't fill the sample.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    counted = labelled.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()  # one row per language
    sizes = {row["lang"]: max(row["n"], 1) for row in counted}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    chosen = labelled.where(F.pmod("key", F.lit(1 << 30)) < share[F.col("lang")] * float(1 << 30))
    parts = F.regexp_extract_all("text", F.lit(f"({WORD_PATTERN})"))
    last = F.greatest(F.size("parts") - words_per_doc, F.lit(0)) + 1
    window = F.slice("parts", (F.pmod(F.xxhash64("key"), last) + 1).cast("int"), words_per_doc)
    rows = chosen.withColumn("parts", parts).select("lang", "key", window.alias("parts")).dropDuplicates(["lang", "key"])
    return [(row["lang"], row["parts"]) for row in rows.orderBy("key", "lang").collect()]


def fit(sample: list[tuple[str, list[str]]], passes: int = 25, rate: float = 0.5, decay: float = 1e-4, seed: int = 0) -> Field:
    """Fit weights and transitions by gradient ascent on the likelihood of the labels of code-switched lines.

    The pieces of the sample are cut at random places and shuffled, then joined to lines, so each line changes its language now
    and then, at known places.
    """
    languages = sorted({lang for lang, _ in sample})
    chance = np.random.default_rng(seed)
    pieces = []
    for lang, parts in sample:
        cut = int(chance.integers(0, len(parts) + 1))
        pieces += [(languages.index(lang), part) for part in (parts[:cut], parts[cut:]) if part]
    chance.shuffle(pieces)
    flat = pa.array([w for _, part in pieces for w in part], pa.string()).dictionary_encode()
    plain = _letters(flat.dictionary)
    label = np.repeat([k for k, _ in pieces], [len(part) for _, part in pieces]).astype(np.int64)
    code = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    real = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[code]
    label, code = label[real], code[real]
    n, size = len(languages), 2 * WORDS_PER_DOC
    field = Field(languages, np.zeros((TABLE, n)), np.zeros((n, n)))
    if not len(code):
        return Field([], field.weights[:, :0], field.transitions[:0, :0])
    first = np.arange(0, len(code), size)
    length = np.minimum(size, len(code) - first)
    owner, feature = _features(plain)
    inner = np.flatnonzero(np.arange(len(code)) % size)  # words with one before them in their line
    seen = np.zeros((n, n))
    np.add.at(seen, (label[inner - 1], label[inner]), 1)
    squares, change_squares, truth = np.full_like(field.weights, 1e-6), np.full((n, n), 1e-6), np.eye(n)[label]
    for _ in range(passes):
        emission = field.emissions(len(plain), owner, feature)[code]
        expected = np.zeros((n, n))
        chances = field.marginals(emission, first, length, expected)
        by_word = np.stack([np.bincount(code, (truth - chances)[:, k], len(plain)) for k in range(n)], axis=1)
        slope = np.stack([np.bincount(feature, by_word[owner, k], TABLE) for k in range(n)], axis=1) - decay * len(code) * field.weights / TABLE
        squares += slope**2
        field.weights += rate * slope / np.sqrt(squares)
        slope = seen - expected - decay * len(code) * field.transitions
        change_squares += slope**2
        field.transitions += rate * slope / np.sqrt(change_squares)
    return field


def label_texts(texts: pa.Array, field: Field) -> pa.Array:
    """Language, score and spans of each text."""
    found = words(texts)
    plain = _letters(found.distinct)
    real = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[found.code] if len(found.code) else np.zeros(0, bool)
    text, code, n = found.text[real], found.code[real], len(texts)
    names = pa.array([*field.languages, UNKNOWN], pa.string())
    length = np.bincount(text, minlength=n)
    if not field.languages or not len(code):
        best, score, new = np.full(n, len(names) - 1), np.zeros(n), np.zeros(0, np.int64)
        label = new
    else:
        chances = field.marginals(field.emissions(len(plain), *_features(plain))[code], np.cumsum(length) - length, length)
        sums = np.stack([np.bincount(text, chances[:, k], n) for k in range(len(field.languages))], axis=1)
        best = np.where(length > 0, sums.argmax(axis=1), len(names) - 1)
        score = np.minimum(sums.max(axis=1) / np.maximum(length, 1), 1.0)
        label = chances.argmax(axis=1)
        new = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (text[1:] != text[:-1])])
    spans = pa.StructArray.from_arrays([names.take(pa.array(label[new])), pa.array(np.diff(np.r_[new, len(label)]).astype(np.int32))],
                                       fields=list(_RESULT.field("spans").type.value_type))
    bounds = np.searchsorted(text[new], np.arange(n + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                                      fields=list(_RESULT))


def languages_of(text: Column | str, field: Field) -> Column:
    """A struct for each text: ``lang``, ``score`` (mean probability of that language over the words) and ``spans`` in order."""

    def work(texts: pa.Array) -> pa.Array:
        return by_slices(texts, _RESULT, lambda part: label_texts(part, field), _SLICE_BYTES)

    work.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    span = T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.IntegerType())])
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                         T.StructField("spans", T.ArrayType(span))])
    return F.arrow_udf(work, kind)(text)
