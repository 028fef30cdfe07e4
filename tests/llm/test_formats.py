"""Token files, piece encoding, web archives and preference pairs: exact round trips."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from emporia.llm.hashing import text_slices
from emporia.llm.pieces import SPACE, KnownWords, Pieces, decode_documents, default_model, encode_documents, encode_documents_job
from emporia.llm.preferences import format_preferences
from emporia.llm.token_files import TokenFile, WordwiseEncoder, read_token_files, write_token_files
from emporia.llm.warc import LoserTree, merge_runs, read_captures, read_index, write_archives
from emporia.session import fresh_dir

TEXTS = ["Hello world", " two  spaces \n and\n lines ", "", None, "naïve 日本語 😀 <|endoftext|>", "a" * 3000, "  x\t y", "Hello world"]


def _documents(spark):
    return spark.createDataFrame([(i * 3 % 8, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    folder = fresh_dir(spark, "t-tokens")
    write_token_files(_documents(spark), folder, path, 2).write.parquet(f"{folder}-list")
    files, start, want = spark.read.parquet(f"{folder}-list"), 0, []
    for row in _documents(spark).orderBy("doc_id").collect():
        ids = np.array([*whole.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert [tuple(r) for r in read_token_files(files).orderBy("doc_id").collect()] == want
    name = files.where("n_tokens > 1").first().file
    with open(name.removeprefix("file:"), "rb") as f:
        data = bytearray(f.read())
    data[12] ^= 255  # made-up damage within the first frame
    with open(damaged := f"{name.removeprefix('file:')}.damaged", "wb") as f:
        f.write(data)
    with pytest.raises(Exception):
        TokenFile(damaged)[0]


def test_added_tokens_get_their_own_id_wherever_they_stand():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    whole, mark = Tokenizer.from_str(definition), "<|endoftext|>"
    texts = [mark, f"one{mark}two", f"a  {mark}  b", f"a {mark} b\n {mark}\n", f"{mark}{mark} "]
    for text, ids in zip(texts, _encoded(WordwiseEncoder(definition), texts)):
        assert ids == whole.encode(text, add_special_tokens=False).ids
        assert ids.count(whole.token_to_id(mark)) == text.count(mark)


def _encoded(encoder, texts):
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        ids, bounds = encoder.encode(data, offsets)
        out += [ids[a:b].tolist() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
    return out


def test_words_next_to_any_white_space_are_encoded_as_in_the_whole_text():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    encoder, whole, rng = WordwiseEncoder(definition), Tokenizer.from_str(definition), random.Random(3)
    parts = [" ", " ", "  ", "\n", " \n ", "a", "be", "é", "à", "\xa0", "\x85", "\u2003", "\u3000", "\u2019", "字", "1", "'s", "\t", "\x1c", "😀", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    for _ in range(2):  # the second time all words are known
        assert _encoded(encoder, texts) == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_segmentations_are_the_best_of_all_and_decode_to_the_text(spark):
    pieces = Pieces.load(default_model())
    scores = {pieces.names[i]: pieces.scores[i] for i in pieces.text_ids}

    def every(text):
        if not text:
            return [0.0]
        ends = [e for e in range(1, len(text) + 1) if text[:e] in scores]
        out = [scores[text[:e]] + s for e in ends for s in every(text[e:])]
        return out if 1 in ends else out + [pieces.unknown + s for s in every(text[1:])]

    texts = [SPACE + word for word in ("hello", "", "x😀y", "aaaaaa", "😀" * 5, "the.the", "$$$$")]
    found = pieces.segmentations(texts, 4)
    for i, text in enumerate(texts):
        best = sorted(every(text), reverse=True)[:4]
        assert found.scores[i].tolist() == pytest.approx(best + [float("-inf")] * (4 - len(best)))
        ways = [tuple(found.pieces[b:b + n]) for b, n in zip(found.begins[i], found.lengths[i])][:len(best)]
        assert len(set(ways)) == len(best)
        assert {pieces.decode(way) for way in ways} == {text[1:]}
    spaced = ["if x:", "a   b", "    is  it", "  ", "x ▁ y "]
    table = spark.createDataFrame(list(enumerate(spaced)), "doc_id long, text string")
    for row in encode_documents(table, pieces, n_best=3).collect():
        best = sorted(every((SPACE + spaced[row.doc_id]).replace(" ", SPACE)), reverse=True)[:3]
        assert [row.score, *[o.score for o in row.others]] == pytest.approx(best, rel=0, abs=1e-3)
    encoded = encode_documents(_documents(spark), pieces, n_best=3)
    decoded = {r.doc_id: r.text for r in decode_documents(encoded, pieces).collect()}
    assert decoded == {r.doc_id: r.text or "" for r in _documents(spark).collect()}
    for row in encoded.where("size(others) > 0").collect():
        assert row.score >= row.others[0].score
        ids = list(row.ids)
        for change in sorted(row.others[0].changes, key=lambda c: -c["at"]):
            ids[change["at"]:change["at"] + change["length"]] = change["ids"]
        assert pieces.decode(ids) == decoded[row.doc_id]


def test_only_words_with_equally_good_segmentations_are_searched_at_once(monkeypatch):
    pieces, rng, searched, search = Pieces.load(default_model()), random.Random(5), [], Pieces.segmentations
    words = sorted({"".join(rng.choices(["th", "e", "ing", "a", "on", "é", "😀", SPACE, ".\n"], k=rng.randint(0, 7))) for _ in range(3000)})
    monkeypatch.setattr(Pieces, "segmentations", lambda self, texts, n: searched.extend(texts) or search(self, texts, n))
    known = KnownWords(pieces, 5)
    numbers = known.look_up(words)
    every = search(pieces, [SPACE + w for w in words], 5)
    assert set(searched) == {SPACE + w for w, s in zip(words, every.scores) if s[0] == s[1]}
    assert len(searched) < len(words) / 5
    for i, number in enumerate(numbers.tolist()):
        begin, first = known.begins[number], every.begins[i, 0]
        assert known.ids[begin:begin + known.lengths[number]].tolist() == every.pieces[first:first + every.lengths[i, 0]].tolist()
        assert known.scores[number] == every.scores[i, 0] and known.losses[number] == every.scores[i, 0] - every.scores[i, 1]


def test_long_texts_without_spaces_are_encoded_whole(spark):
    long = "字😀ab" * 5_000
    table = spark.createDataFrame([(1, long), (2, long[:-1] + " " + long), (3, "ab")], "doc_id long, text string")
    pieces = Pieces.load(default_model())
    got = {r.doc_id: r for r in decode_documents(encode_documents(table, pieces), pieces).collect()}
    assert {k: r.text for k, r in got.items()} == {r.doc_id: r.text for r in table.collect()}
    assert all(len(got[k].others) == 4 for k in (1, 2))


def test_exported_documents_come_back_from_their_pieces(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "coalesce(text, '') as text")
    encoded = encode_documents_job(spark, folder).persist()
    back = encoded.select("doc_id", "text")
    assert back.exceptAll(docs).count() == docs.exceptAll(back).count() == 0
    assert encoded.selectExpr("max(size(others))").first()[0] == 4


@pytest.fixture
def several_tasks(spark):
    """Keeps small shuffles apart, so that few rows make several archives."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_no_pages_make_no_captures(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = fresh_dir(spark, "t-warc")
    write_archives(pages, folder).write.parquet(f"{folder}-runs")
    assert read_captures(read_index(merge_runs(spark.read.parquet(f"{folder}-runs"), folder, 3))).isEmpty()


def test_loser_tree_merges_any_number_of_runs():
    for n in (0, 1, 2, 5, 8):
        runs = [sorted(b"k%03d 1 %d\n" % (i * 7 % 50, r) for i in range(r * 3)) for r in range(n)]
        assert list(LoserTree([iter(r) for r in runs])) == sorted(sum(runs, []))


def test_preferences_share_one_prompt_and_train_on_answers_only(spark):
    # Made-up conversations.
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "good")]
    other = said[:3] + [("assistant", "bad"), ("user", "why?")]
    rows = [(1, "chosen", i, *t) for i, t in enumerate(said)] + [(1, "rejected", i, *t) for i, t in enumerate(other)]
    rows += [(2, s, 0, "user", "same") for s in ("chosen", "rejected")] + [(None, "chosen", 0, "user", "x"), (3, "chosen", None, "user", "x")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "pair_id long, side string, turn long, role string, text string, split int")
    got = format_preferences(turns).orderBy("pair_id", "part", "turn").collect()
    assert [(r.pair_id, r.part, r.turn, r.text[r.loss_start:r.loss_end]) for r in got] == [
        (1, "chosen", 3, "good<|end|>\n"), (1, "prompt", 0, ""), (1, "prompt", 1, ""), (1, "prompt", 2, ""),
        (1, "rejected", 3, "bad<|end|>\n"), (1, "rejected", 4, ""), (2, "prompt", 0, ""),
        (3, "chosen", None, "")]
    assert format_preferences(turns.limit(0)).count() == 0


def test_every_message_of_a_turn_is_compared_and_rendered(spark):
    # Made-up conversations.
    both = [(0, "user", None), (0, "user", "hi"), (1, "assistant", "a"), (None, "user", "bye")]
    rows = [(1, side, *t) for side, last in (("chosen", "b"), ("rejected", "c")) for t in [*both, (1, "assistant", last)]]
    turns = spark.createDataFrame(rows + rows[:2], "pair_id long, side string, turn long, role string, text string")
    got = format_preferences(turns).selectExpr("part", "turn", "split(text, '\n|<.end')[1] as said").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("prompt", 0, ""), ("prompt", 0, "hi"), ("prompt", 1, "a"), ("chosen", 1, "b"), ("rejected", 1, "c"),
        ("chosen", None, "bye"), ("rejected", None, "bye")], key=str)
