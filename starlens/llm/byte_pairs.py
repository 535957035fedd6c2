"""Byte-pair token ids of many texts at once.

Running text repeats its words, so each distinct word of a slice of texts is encoded once and its ids are copied to
wherever it stands. Texts are cut only where the tokenizer itself always cuts: before white space that follows a visible
ASCII character. The ids are therefore those of the whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that byte-level vocabularies write as themselves; the others stand, in order, as the characters from 256 on.
PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Longer words take the slower way, which bears any length.
SHORT = 200

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True


def runs(flat: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that begin at ``start`` and hold ``count`` values, one after another."""
    before = np.cumsum(count) - count
    return flat[np.arange(count.sum()) + np.repeat(start - before, count)]


class BytePairs:
    """Token ids by a byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.general = Tokenizer.from_str(definition)
        self.general.encode_special_tokens = True
        other = [b for b in range(256) if b not in set(PLAIN_BYTES)]
        byte_of = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + i): b for i, b in enumerate(other)}
        special = {token.content for token in self.general.get_added_tokens_decoder().values()}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in self.general.get_vocab().items() if piece not in special}
        self.quick = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.n_bytes[list(ranks.values())] = [len(piece) for piece in ranks]

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words: a flat array, and where in it each word starts and how many it has."""
        size = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        # Words of this form can be encoded as one text: the tokenizer cuts between any two of them.
        short = _SPACE[data[ends[:-1]]] & _VISIBLE[data[ends[1:] - 1]] & (size <= SHORT)
        count = np.zeros(len(words), np.int64)
        together = (words.filter(pa.array(short)).buffers()[2] or pa.py_buffer(b""))[:int(size[short].sum())]
        quick = np.array(self.quick.encode_ordinary(together.to_pybytes().decode()), np.int32)
        upto = np.searchsorted(np.cumsum(self.n_bytes[quick]), np.cumsum(size[short])) + 1
        count[short] = np.diff(np.r_[0, upto])
        others = [found.ids for found in self.general.encode_batch_fast(words.filter(pa.array(~short)).to_pylist(), add_special_tokens=False)]
        count[~short] = [len(ids) for ids in others]
        start = np.zeros(len(words), np.int64)
        start[short] = np.r_[0, upto][:-1]
        start[~short] = len(quick) + np.cumsum(count[~short]) - count[~short]
        return np.concatenate([quick, *[np.array(ids, np.int32) for ids in others]]), start, count

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each; NULL, like empty text, has none."""
        texts = pc.fill_null(texts, "")
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:ends[-1]]
        if ends[0] == ends[-1]:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = _SPACE[data[1:]] & _VISIBLE[data[:-1]]
        cut[ends] = True
        cut[:ends[0]] = False
        at = np.flatnonzero(cut)
        words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), texts.buffers()[2]).dictionary_encode()
        flat, start, count = self._of_words(words.dictionary)
        code = words.indices.to_numpy(zero_copy_only=False)
        each = count[code]
        return runs(flat, start[code], each), np.diff(np.r_[0, np.cumsum(each)][np.searchsorted(at, ends)])


@lru_cache(maxsize=2)
def byte_pairs(definition: str) -> BytePairs:
    """One encoder for all tasks of a Python worker."""
    return BytePairs(definition)
