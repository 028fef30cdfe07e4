"""SentencePiece encoding with the best few segmentations, and decoding.

No piece has a space after another character, so a text's lattice falls apart into one small
lattice per word, together with all spaces before it.
All new words of a slice of texts are segmented at once. A forward Viterbi pass gives each word's
best segmentation and what its next best one loses. A document's ``n`` best segmentations change
no other words than the ``n - 1`` that lose least, so only those words' further segmentations are
searched and combined. A segmentation's score is the sum of its pieces' scores.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporia.llm.hashing import ranges, text_slices
from emporia.llm.lattices import Lattice, PrefixTree, Segmentations
from emporia.llm.workers import giving_back

SPACE = "▁"
# What an unknown character costs beyond the worst piece, as in SentencePiece's unigram models.
UNKNOWN_PENALTY = 10.0
# A task forgets its words when their segmentations have more ids than this (with the words about 150 MB).
REMEMBERED_IDS = 3_000_000
# Words searched together; more of them need more memory.
WORDS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class Pieces:
    """A model's vocabulary: text pieces with ids and scores, and the ids of its 256 bytes."""

    names: list[str]
    scores: list[float]
    text_ids: list[int]
    byte_ids: list[int]

    @classmethod
    def load(cls, model_file: str) -> "Pieces":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model needs byte fallback to spell unknown characters")
        text = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], text, byte_ids)

    @cached_property
    def tree(self) -> PrefixTree:
        return PrefixTree.of({self.names[i]: i for i in self.text_ids})

    @cached_property
    def unknown(self) -> float:
        return min((self.scores[i] for i in self.text_ids if self.scores[i] > -1e8), default=0.0) - UNKNOWN_PENALTY

    def lattice(self, texts: list[str]) -> Lattice:
        return Lattice.of(texts, self.tree, np.array(self.scores), self.unknown)

    def segmentations(self, texts: list[str], n: int) -> Segmentations:
        """The ``n`` best segmentations of every text as piece ids; no text may be empty.

        A character that is no piece is spelled in the ids of its bytes.
        """
        return self.spelled(self.lattice(texts).best_few(n))

    def spelled(self, found: Segmentations) -> Segmentations:
        """``found`` with the ids of their bytes for characters that are no pieces."""
        unknown = found.pieces < 0
        if not unknown.any():
            return found
        characters = [chr(-p - 1).encode() for p in found.pieces[unknown].tolist()]
        widths = np.ones(len(unknown), np.int64)
        widths[unknown] = [len(c) for c in characters]
        ids = np.repeat(found.pieces, widths)
        ids[ids < 0] = np.array(self.byte_ids)[np.frombuffer(b"".join(characters), np.uint8)]
        place = np.append(0, np.cumsum(widths))
        begins = place[found.begins]
        return Segmentations(ids, begins, place[found.begins + found.lengths] - begins, found.scores)

    def decode(self, ids: list[int]) -> str:
        """The text of a piece sequence; the first piece's leading space goes."""
        spelled = b"".join(map(self._spelling.__getitem__, ids))
        return spelled.decode("utf-8", "replace").replace(SPACE, " ")[1:]

    @cached_property
    def _spelling(self) -> list[bytes]:
        out = [name.encode() for name in self.names]
        for value, i in enumerate(self.byte_ids):
            out[i] = bytes([value])
        return out


def marked(text: str) -> str:
    """``text`` with a single space before each word but the first; all others are part of a word, as U+2581.

    Every word has one more space before it, also the first. A literal U+2581 is a space, as it
    is in the pieces.
    """
    text = text.replace(SPACE, " ")
    if "  " not in text and text[:1] != " ":
        return text
    return re.sub("(?<= ) ", SPACE, " " + text)[1:]


def words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The words of all texts as places in a list of different words, that list, and each text's number of words."""
    split = pc.split_pattern(pa.array([marked(t) if t else None for t in texts.to_pylist()], pa.large_string()), " ")
    found = split.flatten().dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False).tolist(), split.value_lengths().fill_null(0).to_numpy()


class KnownWords:
    """The best segmentation of all words met so far, under the words' numbers, and further ones of some."""

    def __init__(self, pieces: Pieces, n: int):
        self.pieces, self.n = pieces, n
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.begins, self.lengths = np.zeros((2, 0), np.int32)
        # The best segmentation's score, and what the next best one loses.
        self.scores, self.losses = np.zeros((2, 0))
        # The n best segmentations of a word are in a row of those found together.
        self.few: dict[int, tuple[Segmentations, int]] = {}
        self.few_ids = 0

    def look_up(self, words: list[str]) -> np.ndarray:
        """The numbers of different words, which hold until the next call."""
        if len(self.ids) + self.few_ids > REMEMBERED_IDS:
            self._forget()
        new = [w for w in words if w not in self.numbers]
        for i in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[i:i + WORDS_AT_ONCE])
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def _learn(self, words: list[str]) -> None:
        first, used = len(self.numbers), len(self.ids)
        self.numbers.update(zip(words, range(first, first + len(words))))
        lattice = self.pieces.lattice([SPACE + w for w in words])
        found = self.pieces.spelled(lattice.best_ways())
        ids, begins, lengths, scores = found.pieces, found.begins[:, 0], found.lengths[:, 0], found.scores[:, 0]
        losses = scores - lattice.second[lattice.last]
        # Among equally good segmentations, the search for the n best decides which is first.
        even = np.flatnonzero(losses <= 1e-12 * np.abs(scores))
        self.search(first + even, [words[i] for i in even.tolist()])
        firsts = [self.ids_of(word, 0) for word in (first + even).tolist()]
        lengths[even] = [len(f) for f in firsts]
        begins[even] = len(ids) + np.cumsum(lengths[even]) - lengths[even]
        self.ids = np.concatenate((self.ids, ids, *firsts), dtype=np.int32, casting="same_kind")
        self.begins = np.concatenate((self.begins, begins + used), dtype=np.int32, casting="same_kind")
        self.lengths = np.concatenate((self.lengths, lengths), dtype=np.int32, casting="same_kind")
        self.scores, self.losses = np.concatenate((self.scores, scores)), np.concatenate((self.losses, losses))

    def search(self, numbers: np.ndarray, words: list[str]) -> None:
        """Find the ``n`` best segmentations of ``words``, which have these numbers."""
        new = [(number, SPACE + word) for number, word in zip(numbers.tolist(), words) if number not in self.few]
        for i in range(0, len(new), WORDS_AT_ONCE):
            some, texts = zip(*new[i:i + WORDS_AT_ONCE])
            found = self.pieces.segmentations(list(texts), self.n)
            self.few.update((number, (found, row)) for row, number in enumerate(some))
            self.few_ids += len(found.pieces)

    def scores_of(self, word: int) -> np.ndarray:
        found, row = self.few[word]
        return found.scores[row]

    def ids_of(self, word: int, choice: int) -> np.ndarray:
        found, row = self.few[word]
        begin = found.begins[row, choice]
        return found.pieces[begin:begin + found.lengths[row, choice]]


def combine(scores: list[list[float]], n: int) -> list[tuple[float, list[tuple[int, int]]]]:
    """The ``n`` best choices of one segmentation per word, as (loss, [(word, choice), ...]).

    ``scores`` has a row for each word, with its segmentations' scores from the best down and
    -inf for missing ones. Only choices other than a word's best are listed.
    """
    losses = [[row[0] - s for s in row] for row in scores]
    out, heap, seen = [], [(0.0, (0,) * len(losses))], set()
    while heap and len(out) < n:
        lost, choice = heapq.heappop(heap)
        out.append((lost, [(w, c) for w, c in enumerate(choice) if c]))
        for k, loss in enumerate(losses):
            step = (*choice[:k], choice[k] + 1, *choice[k + 1:])
            if step[k] < n and loss[step[k]] < float("inf") and step not in seen:
                seen.add(step)
                heapq.heappush(heap, (lost + loss[step[k]] - loss[choice[k]], step))
    return out


_ENCODED = ("ids array<int>, score double, "
            "others array<struct<score:double,changes:array<struct<at:int,length:int,ids:array<int>>>>>")


def encode_documents(docs: DataFrame, pieces: Pieces, n_best: int = 5) -> DataFrame:
    """``doc_id, ids, score, others``: every text's best segmentation and the next ones.

    ``others`` holds up to ``n_best - 1`` further segmentations, each as its score and its
    changes to ``ids``: from position ``at`` on, ``length`` ids are replaced by others. NULL
    counts as empty and has no ids. Rows are encoded one by one, so repeated ids are fine.
    """
    arrow = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("score", pa.float64()), (
        "others", pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
            [("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(pieces, n_best)

        def others(best: float, found: np.ndarray, at: np.ndarray) -> list[dict]:
            """A text's next segmentations; ``found`` are the words to change, whose ids begin ``at``."""
            found, at = found.tolist(), at.tolist()
            return [{"score": best - lost, "changes": [
                {"at": at[w], "length": known.lengths[found[w]], "ids": known.ids_of(found[w], c)} for w, c in changes]}
                for lost, changes in combine([known.scores_of(w).tolist() for w in found], n_best)[1:]]

        for batch in batches:
            for row, end, _, _ in text_slices(batch.column(1)):
                part = batch.slice(row, end - row)
                places, different, counts = words(part.column(1))
                numbers = known.look_up(different)
                found, bounds = numbers[places], np.append(0, np.cumsum(counts))
                scores, losses, lengths = known.scores[found], known.losses[found], known.lengths[found]
                ids, begins = known.ids[ranges(known.begins[found], lengths)], np.append(0, np.cumsum(lengths))
                offsets, rows = begins[bounds], list(zip(bounds.tolist(), bounds[1:].tolist()))
                # Each text's words that lose least with another segmentation.
                cheap = [a + np.argsort(losses[a:b], kind="stable")[:n_best - 1] for a, b in rows]
                changed = np.unique(places[np.concatenate(cheap)])
                known.search(numbers[changed], [different[i] for i in changed.tolist()])
                best = [float(scores[a:b].sum()) for a, b in rows]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), pa.array(best, pa.float64()),
                    pa.array([others(score, found[w], begins[w] - offset) if len(w) else [] for score, w, offset in zip(best, cheap, offsets)],
                             arrow.field("others").type)], schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(giving_back(run), "doc_id long, " + _ENCODED)


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """All columns of ``encoded`` and ``text``, decoded from ``ids``; NULL ids give an empty text.

    The text equals the encoded one, except that a literal U+2581 comes back as a space.
    """
    at_ids = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                listed = part.column(at_ids)
                ids, ends = listed.flatten().to_numpy().tolist(), np.cumsum(listed.value_lengths().fill_null(0)).tolist()
                texts = [pieces.decode(ids[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return encoded.mapInArrow(giving_back(run), StructType([*encoded.schema.fields, StructField("text", StringType())]))


def encode_and_decode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """The five best segmentations of every text, and the text that the best one gives back."""
    return decode_documents(encode_documents(docs, pieces), pieces)


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The exported documents' five best segmentations and their decoded texts."""
    return encode_and_decode(spark.read.parquet(f"{export_dir}/documents.parquet"), Pieces.load(default_model()))
