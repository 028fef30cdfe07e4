"""Token ids of documents in seekable files.

A file is a row of independent zstandard frames, one for each document, in ascending doc_id
order. A frame holds the document's ids as little-endian unsigned 32-bit integers and its own
content checksum. The last frame holds the doc_ids, as signed 64-bit integers. After it comes
a seek table in the public seekable format: a skippable frame with each frame's compressed
and original size, so a reader decompresses only the documents it wants.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.files import store, write_whole
from emporia.llm.hashing import range_hashes, ranges, text_slices
from emporia.llm.workers import kept
from emporia.session import fresh_dir

# The seekable format's marks: a skippable frame's first bytes, and the file's last bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
NO_ID = -(1 << 63)
# Words whose ids a Python worker remembers from one task to the next (about 60 MB).
REMEMBERED_WORDS = 2_000_000


def frames_with_table(documents: Iterable[tuple[int | None, bytes]]) -> Iterator[bytes]:
    """The bytes of a file: ``documents`` are (doc_id, ids as bytes) in their final order."""
    packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
    sizes, names = [], []
    for doc_id, ids in documents:
        yield (frame := packer.compress(ids))
        sizes.append((len(frame), len(ids)))
        names.append(NO_ID if doc_id is None else doc_id)
    listed = np.array(names, "<i8").tobytes()
    yield (frame := packer.compress(listed))
    sizes.append((len(frame), len(listed)))
    table = b"".join(struct.pack("<II", *s) for s in sizes)
    yield struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(sizes), 0, SEEKABLE)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        files, path = store(uri)
        self.data = files.open_input_file(path)
        end = self.data.size()
        count, _, mark = struct.unpack("<IBI", self._bytes(end - 9, 9))
        if mark != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        sizes = np.frombuffer(self._bytes(end - 9 - 8 * count, 8 * count), "<u4").reshape(-1, 2).astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(sizes[:, 0])))
        self.lengths = sizes[:-1, 1] // 4
        self.doc_ids = np.frombuffer(self._frame(count - 1), "<i8")

    def _bytes(self, at: int, size: int) -> bytes:
        self.data.seek(at)
        return self.data.read(size)

    def _frame(self, i: int) -> bytes:
        # Decompression fails if the content does not match the frame's checksum.
        return zstandard.ZstdDecompressor().decompress(self._bytes(int(self.starts[i]), int(self.starts[i + 1] - self.starts[i])))

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        return np.frombuffer(self._frame(i), "<u4")


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never merges across the start of a space that follows another character
    than white space, so a text may be cut there. Words are told apart by 64-bit hashes, which
    are computed and looked up for a whole slice of texts at once. The text of an added token,
    such as ``<|endoftext|>``, gets that token's id.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # A token is written with one character for each of its bytes.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        # The hashes of known words, sorted, and where each one's ids lie in ``ids``.
        self.hashes, self.begins, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    @staticmethod
    def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words begin: at every text and at spaces after a character that is surely not white space."""
        cut = np.zeros(len(data), bool)
        if len(data) > 2:
            # Beyond ASCII, white space is found below U+00C0 and among characters of three bytes.
            letter = (data[1:-1] > 32) & (data[1:-1] < 127) | (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
            cut[2:] = (data[2:] == 32) & letter
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and for each text the index of its first id (and the end)."""
        starts = self.cuts(data, offsets)
        ends = np.append(starts[1:], len(data))
        words, first, which = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.hashes, words), max(0, len(self.hashes) - 1))
        new = self.hashes[place] != words if len(self.hashes) else np.ones(len(words), bool)
        ids, sizes = self._tokenized(data, starts[first[new]], ends[first[new]])
        begins, lengths = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        begins[~new], lengths[~new] = self.begins[place[~new]], self.lengths[place[~new]]
        begins[new], lengths[new] = self.used + np.cumsum(sizes) - sizes, sizes
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids[:self.used], np.zeros(self.used + len(ids), np.uint32)))
        self.ids[self.used:self.used + len(ids)] = ids
        if len(self.hashes) + len(sizes) <= REMEMBERED_WORDS:
            self.used += len(ids)
            order = np.argsort(every := np.concatenate((self.hashes, words[new])), kind="stable")
            self.hashes = every[order]
            self.begins = np.concatenate((self.begins, begins[new]))[order]
            self.lengths = np.concatenate((self.lengths, lengths[new]))[order]
        out = self.ids[ranges(begins[which], lengths[which])]
        return out, np.append(0, np.cumsum(lengths[which]))[np.searchsorted(starts, offsets)]

    def _tokenized(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, and how many each has.

        Words between whose neighbours a text may be cut are joined to one text, as a call for
        each is slow; the ids' bytes tell where each word ends.
        """
        def ids_of(texts: list[bytes]) -> list[list[int]]:
            found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
            return [e.ids for e in found]

        joins = (data[starts] == 32) & (data[ends - 1] > 32) & (data[ends - 1] < 127)
        single = ids_of([data[a:b].tobytes() for a, b in zip(starts[~joins].tolist(), ends[~joins].tolist())])
        lengths = (ends - starts)[joins]
        joined = np.array(ids_of([data[ranges(starts[joins], lengths)].tobytes()])[0], np.uint32)
        last = np.searchsorted(np.cumsum(self.token_bytes[joined]), np.cumsum(lengths)) + 1
        sizes = np.empty(len(starts), np.int64)
        sizes[joins], sizes[~joins] = np.diff(last, prepend=0), [len(s) for s in single]
        begins = np.empty(len(starts), np.int64)
        begins[joins] = last - sizes[joins]
        begins[~joins] = len(joined) + np.cumsum(sizes[~joins]) - sizes[~joins]
        every = np.concatenate((joined, np.fromiter(chain.from_iterable(single), np.uint32)))
        return every[ranges(begins, sizes)], sizes


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode ``docs (doc_id, text)`` into files below ``folder``; one row ``part, file, n_tokens`` each.

    Every document ends with ``end_id``. NULL texts are empty; NULL doc_ids come first; rows
    that repeat a doc_id are kept, ordered by their texts. ``part`` ascends with doc_id.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, total = TaskContext.get().partitionId(), 0
        encoder = kept(("words of a tokenizer", definition), lambda: WordwiseEncoder(definition))

        def documents() -> Iterator[tuple[int | None, bytes]]:
            nonlocal total
            for batch in batches:
                for row, stop, data, offsets in text_slices(batch.column(1)):
                    ids, bounds = encoder.encode(data, offsets)
                    total += len(ids) + stop - row
                    for doc_id, a, b in zip(batch.column(0).slice(row, stop - row).to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                        yield doc_id, ids[a:b].astype("<u4").tobytes() + end

        name = f"{folder}/part-{part:06d}.{os.urandom(8).hex()}.zst"
        write_whole(name, frames_with_table(documents()))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([name]), pa.array([total], pa.int64())],
                                         ["part", "file", "n_tokens"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
                .mapInArrow(run, "part long, file string, n_tokens long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``files (part, file, n_tokens)``.

    ``start`` counts the ids of all documents before it.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(name)
                starts = start + np.concatenate(([0], np.cumsum(file.lengths)))[:-1]
                sums = [zlib.crc32(file[i]) for i in range(len(file))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.doc_ids, mask=file.doc_ids == NO_ID), pa.array(starts, pa.int64()),
                    pa.array(file.lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    count = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(count, "file").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write the exported documents' token ids and list them as read back from the files."""
    folder = fresh_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    written = write_token_files(spark.read.parquet(f"{export_dir}/documents.parquet"), f"{folder}/files", tokenizer, 2)
    written.write.parquet(f"{folder}/list")
    return read_token_files(spark.read.parquet(f"{folder}/list"))
