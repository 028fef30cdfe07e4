"""The best few ways to cut many short texts into scored pieces, found for all texts at once.

A forward Viterbi pass gives the two best scores up to every position of a text, and with them
its best segmentation. For more of them, the best scores are an exact heuristic for an A* search
that walks back from the text's end: a path's own score and the best score up to its start bound
all that it can become. Each step extends the open paths among a text's ``n`` best, so no other
path is ever followed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emporia.llm.hashing import ranges


@dataclass(frozen=True)
class PrefixTree:
    """All beginnings of some names as numbered nodes; node 0 is the empty one."""

    letters: np.ndarray  # by code point: the letter's number, 0 if no name has it
    keys: np.ndarray  # node * width + letter, sorted
    nodes: np.ndarray  # the node that each key leads to
    values: np.ndarray  # by node: the name's value, -1 for a mere beginning
    width: int

    @classmethod
    def of(cls, names: dict[str, int]) -> "PrefixTree":
        used = sorted(set("".join(names)))
        letters = np.zeros(0x110000, np.int64)
        letters[[ord(c) for c in used]] = np.arange(1, len(used) + 1)
        number, width = dict(zip(used, range(1, len(used) + 1))), len(used) + 1
        steps: dict[int, int] = {}
        values = {}
        for name, value in names.items():
            node = 0
            for c in name:
                node = steps.setdefault(node * width + number[c], len(steps) + 1)
            values[node] = value
        keys, nodes = np.array(list(steps), np.int64), np.array(list(steps.values()), np.int64)
        order = np.argsort(keys)
        of_node = np.full(len(steps) + 1, -1)
        of_node[list(values)] = list(values.values())
        return cls(letters, keys[order], nodes[order], of_node, width)

    def step(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The nodes one letter further, -1 where no name goes on like that."""
        keys = nodes * self.width + letters
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.nodes[place], -1)

    def matches(self, codes: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and value of every name in ``codes`` that ends by its start's stop, long ones first."""
        letters = self.letters[codes]
        at, node, size, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            node = self.step(node, letters[at + size])
            at, node, size = at[node >= 0], node[node >= 0], size + 1
            whole = self.values[node] >= 0
            found.append((at[whole], np.full(whole.sum(), size), self.values[node[whole]]))
            inside = at + size < stops[at]
            at, node = at[inside], node[inside]
        start, length, value = map(np.concatenate, zip(*reversed(found)))
        return start, length, value


@dataclass(frozen=True)
class Segmentations:
    """Up to ``n`` segmentations for each text, the best first.

    Row and column of the arrays are text and rank; missing ones have the score -inf.
    """

    pieces: np.ndarray
    begins: np.ndarray  # where a segmentation's pieces begin in ``pieces``
    lengths: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Lattice:
    """All pieces in some texts, and the two best ways to every position.

    Texts lie one after the other; each has one position more than characters.
    """

    first: np.ndarray  # every text's first and last position
    last: np.ndarray
    start: np.ndarray  # between which positions a piece lies
    end: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    best: np.ndarray  # by position: the score of the best way there, and of the next best
    second: np.ndarray
    via: np.ndarray  # by position: the last piece on the best way there, -1 at a text's first

    @classmethod
    def of(cls, texts: list[str], tree: PrefixTree, scores: np.ndarray, unknown: float) -> "Lattice":
        """No text may be empty.

        ``scores`` has the tree's values as its index. A character that is no piece itself may
        stand alone for the score ``unknown``; its piece is its negative code point less one.
        """
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        text_of = np.repeat(np.arange(len(texts)), sizes)
        start, length, piece = tree.matches(codes, np.cumsum(sizes)[text_of])
        alone = np.ones(len(codes), bool)
        alone[start[length == 1]] = False
        alone = np.flatnonzero(alone)
        score = np.concatenate((scores[piece], np.full(len(alone), unknown)))
        start, piece = np.concatenate((start, alone)), np.concatenate((piece, -codes[alone] - 1))
        last = np.cumsum(sizes + 1) - 1
        first = last - sizes
        start += text_of[start]
        end = start + np.concatenate((length, np.ones(len(alone), np.int64)))

        best, second, via = np.full(last[-1] + 1, -np.inf), np.full(last[-1] + 1, -np.inf), np.full(last[-1] + 1, -1)
        best[first] = 0.0
        depth = start - np.repeat(first, sizes + 1)[start]
        order = np.argsort(depth.astype(np.uint16) if sizes.max() < 1 << 16 else depth, kind="stable")
        begins, ends, gains = start[order], end[order], score[order]
        cuts = np.cumsum(np.bincount(depth)).tolist()
        # Pieces that start equally deep in their texts all have different ends.
        for a, b in zip([0, *cuts], cuts):
            begin, to, gain = begins[a:b], ends[a:b], gains[a:b]
            old, new = best[to], best[begin] + gain
            second[to] = np.maximum(np.minimum(old, new), np.maximum(second[to], second[begin] + gain))
            best[to] = np.maximum(old, new)
            better = new > old
            via[to[better]] = order[a:b][better]
        return cls(first, last, start, end, piece, score, best, second, via)

    def best_ways(self) -> Segmentations:
        """The best segmentation of every text; of equally good ones, any."""
        on_way, at = np.zeros(len(self.best), bool), self.last
        while len(at):
            on_way[at] = True
            at = self.start[self.via[at]]
            at = at[self.via[at] >= 0]
        ends = np.cumsum(on_way)[self.last]
        lengths = np.diff(ends, prepend=0)
        return Segmentations(self.piece[self.via[on_way]], (ends - lengths)[:, None], lengths[:, None], self.best[self.last][:, None])

    def best_few(self, n: int) -> Segmentations:
        """The ``n`` best segmentations of every text."""
        order = np.argsort(self.end, kind="stable")
        into = np.bincount(self.end, minlength=len(self.best))
        return _search_back(self.first, self.last, self.best, self.start[order], self.piece[order], self.score[order],
                            np.cumsum(into) - into, into, n)


def _search_back(first: np.ndarray, last: np.ndarray, best: np.ndarray, start: np.ndarray, piece: np.ndarray,
                 score: np.ndarray, begin: np.ndarray, into: np.ndarray, n: int) -> Segmentations:
    """Pieces are ordered by their ends; ``begin`` and ``into`` say which ones end at a position."""
    # Every path has its text, the position it reaches back to, its score, what it can become at
    # best, its first piece's place in the trail and its number of pieces. Texts stay together.
    text, at, own = np.arange(len(first)), last, np.zeros(len(first))
    bound, path, count = best[last], np.full(len(first), -1), np.zeros(len(first), np.int64)
    done, trail, used = [], [], 0
    small = np.min_scalar_type(len(first))  # short numbers are sorted faster
    while len(text):
        heads = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        held = np.diff(np.append(heads, len(text)))
        is_open = at > first[text]
        busy = np.repeat(np.logical_or.reduceat(is_open, heads), held)
        done.append((text[~busy], bound[~busy], path[~busy], count[~busy], (np.arange(len(text)) - np.repeat(heads, held))[~busy]))
        # With n paths at hand, none worse than the last of them can be among the best.
        limit = np.where(held == n, bound[heads + held - 1], -np.inf)
        limit = np.repeat(np.where(held == n, limit - 1e-12 * np.abs(np.where(held == n, limit, 0)), limit), held)
        grown, stays = np.flatnonzero(is_open), np.flatnonzero(busy & ~is_open)
        edge, parent = ranges(begin[at[grown]], into[at[grown]]), np.repeat(grown, into[at[grown]])
        reach = own[parent] + score[edge] + best[start[edge]]
        good = reach >= limit[parent]
        edge, parent, reach = edge[good], parent[good], reach[good]

        source, reached = np.concatenate((stays, parent)), np.concatenate((bound[stays], reach))
        order = np.argsort(-reached, kind="stable")
        order = order[np.argsort(text[source[order]].astype(small), kind="stable")]
        ordered = text[source[order]]
        order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < n]
        new = order >= len(stays)
        source, bound, edge = source[order], reached[order], edge[order[new] - len(stays)]
        text, at, own, path, count = text[source], at[source], own[source], path[source], count[source] + new
        trail.append((piece[edge], path[new]))
        at[new], own[new], path[new] = start[edge], own[new] + score[edge], np.arange(used, used + len(edge))
        used += len(edge)

    text, bound, path, count, rank = map(np.concatenate, zip(*done))
    piece, before = map(np.concatenate, zip(*trail))
    begin = np.cumsum(count) - count
    out, to = np.empty(count.sum(), np.int64), begin.copy()
    while len(path):
        out[to] = piece[path]
        path, to = before[path], to + 1
        path, to = path[path >= 0], to[path >= 0]
    begins, lengths = np.zeros((2, len(first), n), np.int64)
    scores = np.full((len(first), n), -np.inf)
    begins[text, rank], lengths[text, rank], scores[text, rank] = begin, count, bound
    return Segmentations(out, begins, lengths, scores)
