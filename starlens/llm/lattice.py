"""Piece lattices over a trie of pre-tokens.

A pre-token is a run of spaces with the characters up to the next space. It is cut further between characters that no
vocabulary piece joins; no segmentation crosses such a place, so the parts are independent and stay short also in texts
without spaces. The distinct parts of a slice of texts go into one trie, so work on a shared prefix is done once. Every vocabulary piece that ends at a node is an edge to the
ancestor where it starts. A path of edges from the root to a part's last node is one of its segmentations.

All steps are array operations over nodes or edges of the whole trie.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts that share one trie. More text shares more prefixes but needs more memory.
SLICE_BYTES = 1 << 20

SPACE = " "
#: The sign that stands for a space inside vocabulary pieces.
SPACE_SIGN = "▁"


@dataclass
class Vocabulary:
    """Pieces of a tokenizer and an automaton that reads a piece from its last character to its first.

    Scores are log-probabilities by rank (Zipf's law), as merge vocabularies store ranks and no probabilities.
    ``steps`` holds the automaton's transitions as sorted ``state << 21 | character`` keys with ``targets`` beside them,
    ``piece_at`` the piece whose first character a state has reached, or -1. ``joined`` tells for the last byte of a
    character and the first of the next whether some piece holds both.
    """

    steps: np.ndarray
    targets: np.ndarray
    piece_at: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    surfaces: pa.Array
    joined: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a SentencePiece model with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        children: dict[tuple[int, str], int] = {}
        piece_at, surfaces, byte_ids = [-1], [], np.full(256, -1, np.int64)
        scores, joined = np.full(size, -np.inf), np.zeros((256, 256), bool)
        ranked = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                                  or model.is_unused(i))]
        ranked.sort(key=lambda i: (-model.get_score(i), i))
        mass = np.log(np.sum(1 / (np.arange(len(ranked)) + 1.0)))
        scores[ranked] = -np.log(np.arange(len(ranked)) + 1.0) - mass
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte = int(re.fullmatch("<0x(..)>", piece)[1], 16)
                byte_ids[byte] = i
                surfaces.append(bytes([byte]))
                continue
            surfaces.append(b"" if np.isinf(scores[i]) else piece.replace(SPACE_SIGN, SPACE).encode())
            if np.isinf(scores[i]):
                continue
            state, letters = 0, piece.replace(SPACE_SIGN, SPACE)
            for char, following in zip(letters, letters[1:]):
                joined[char.encode()[-1], following.encode()[0]] = True
            for char in reversed(letters):
                state = children.setdefault((state, char), len(piece_at))
                if state == len(piece_at):
                    piece_at.append(-1)
            piece_at[state] = i
        if (byte_ids < 0).any():
            raise ValueError("the vocabulary needs a piece for every byte, so that any text can be encoded")
        keys = np.array([state << 21 | ord(char) for state, char in children], np.int64)
        order = np.argsort(keys)
        return cls(keys[order], np.array(list(children.values()), np.int64)[order], np.array(piece_at, np.int64), scores,
                   byte_ids, float(scores[ranked].min()) - 1, pa.array(surfaces, pa.binary()), joined)

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The states reached, or -1 where no piece goes on that way."""
        keys = states << 21 | chars
        at = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
        return np.where(self.steps[at] == keys, self.targets[at], -1)


def independent_parts(texts: pa.Array, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts, each with one space put before it, into independent parts: text number, code, and the distinct ones.

    The parts of a text joined together give the text and its leading space, so nothing is lost. Those that start with a
    space begin a pre-token.
    """
    padded = pc.binary_join_element_wise(SPACE, pc.fill_null(texts, ""), "")
    ends = np.frombuffer(padded.buffers()[1], np.int32)[:len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2], np.uint8)[:ends[-1]]
    space = data == ord(SPACE)
    start = space.copy()
    start[1:] &= ~space[:-1]
    # Bytes from 0x80 to 0xBF go on with a character.
    start[1:] |= ~joined[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80) & ~space[1:]
    start[ends[:-1]] = True
    cuts = np.flatnonzero(start)
    text = np.searchsorted(ends, cuts, side="right") - 1
    offsets = np.r_[cuts, ends[-1]].astype(np.int32)
    coded = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(offsets), padded.buffers()[2]).dictionary_encode()
    return text, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


@dataclass
class Trie:
    """Nodes in order of depth; ``levels`` are the bounds of the depths. Node 0 is the root, ``ends`` has a node per string."""

    parent: np.ndarray
    char: np.ndarray
    levels: np.ndarray
    ends: np.ndarray

    @classmethod
    def build(cls, strings: pa.Array) -> Trie:
        order = pc.sort_indices(strings).to_numpy()
        ordered = strings.take(pa.array(order))
        lengths = pc.utf8_length(ordered).to_numpy().astype(np.int64)
        chars = np.frombuffer("".join(ordered.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        start = np.cumsum(lengths) - lengths
        parents, letters, levels = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [0, 1]
        at, live, depth = np.zeros(len(ordered), np.int64), np.flatnonzero(lengths), 0
        while len(live):
            # The strings are sorted, so those that share a node stand next to each other.
            above, char = at[live], chars[start[live] + depth]
            new = np.r_[True, (above[1:] != above[:-1]) | (char[1:] != char[:-1])]
            at[live] = levels[-1] + np.cumsum(new) - 1
            parents.append(above[new])
            letters.append(char[new])
            levels.append(levels[-1] + int(new.sum()))
            depth += 1
            live = live[lengths[live] > depth]
        ends = np.empty_like(at)
        ends[order] = at
        return cls(np.concatenate(parents), np.concatenate(letters), np.array(levels), ends)


@dataclass
class Lattice:
    """The pieces ending at each node: edges ``first[n]`` to ``first[n + 1]`` lead from node n to ``source`` by ``piece``.

    A character that is no piece itself gets an edge of its bytes instead; ``piece`` is then -1 minus the character and
    ``size`` the number of bytes.
    """

    trie: Trie
    first: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    size: np.ndarray
    score: np.ndarray

    @classmethod
    def build(cls, strings: pa.Array, vocabulary: Vocabulary) -> Lattice:
        trie = Trie.build(strings)
        n = len(trie.parent)
        node = np.arange(1, n)
        at, state, single = node, np.zeros(n - 1, np.int64), np.zeros(n, bool)
        nodes, sources, pieces = [], [], []
        while len(node):
            state = vocabulary.step(state, trie.char[at])
            live = state >= 0
            node, at, state = node[live], trie.parent[at[live]], state[live]
            piece = vocabulary.piece_at[state]
            whole = piece >= 0
            nodes.append(node[whole])
            sources.append(at[whole])
            pieces.append(piece[whole])
            if len(nodes) == 1:
                single[node[whole]] = True
            inner = at > 0
            node, at, state = node[inner], at[inner], state[inner]
        spelled = np.flatnonzero(~single[1:]) + 1
        node = np.concatenate([*nodes, spelled])
        source = np.concatenate([*sources, trie.parent[spelled]])
        char = trie.char[spelled]
        size = np.concatenate([np.ones(len(node) - len(spelled), np.int64), 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)])
        piece = np.concatenate([*pieces, -1 - char])
        score = np.where(piece >= 0, vocabulary.scores[np.maximum(piece, 0)], size * vocabulary.byte_score)
        order = np.argsort(node, kind="stable")
        first = np.searchsorted(node[order], np.arange(n + 1))
        return cls(trie, first, source[order], piece[order], size[order], score[order])

    def forward(self, shortest: bool) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the nodes, from the root down: best segmentation if ``shortest``, else the log-sum over all.

        The second array has the number of pieces of the best segmentation, the fewest among equals.
        """
        total, count = np.zeros(len(self.trie.parent)), np.zeros(len(self.trie.parent), np.int64)
        for low, high in zip(self.trie.levels[1:-1], self.trie.levels[2:]):
            edges = slice(self.first[low], self.first[high])
            starts = self.first[low:high] - self.first[low]
            each = np.diff(self.first[low:high + 1])
            reached = total[self.source[edges]] + self.score[edges]
            best = np.maximum.reduceat(reached, starts)
            if shortest:
                pieces = count[self.source[edges]] + self.size[edges]
                pieces[reached < np.repeat(best, each)] = np.iinfo(np.int64).max
                count[low:high] = np.minimum.reduceat(pieces, starts)
                total[low:high] = best
            else:
                total[low:high] = best + np.log(np.add.reduceat(np.exp(reached - np.repeat(best, each)), starts))
        return total, count
