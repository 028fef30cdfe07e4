"""Duplicate groups and repeated passages against brute force over small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from emporia.llm.decisions import keep_rows
from emporia.llm.exact_duplicates import exact_duplicates
from emporia.llm.grouping import components
from emporia.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, parity_sketch
from emporia.llm.repeated_passages import remove_repeated

DDL = "doc_id long, text string, kept string, root string"
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "ONE"), (905, "two words"), (None, "no id at all here")]


def _documents(seed=3):
    """Random word sequences with copies, edited copies, a repeated row and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]
    rows = []
    for i in range(60):
        text = rng.choices(words, k=rng.randint(5, 120))
        rows.append((i, " ".join(text)))
        for j in range(rng.choice([0, 0, 1, 4])):
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((100 * (j + 1) + i, "  ".join(copy)))
    return rows + [rows[0]] + ODD


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], DDL)


def _near(rows, size):
    sets = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append((doc_id, {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()))
    group = {d: d for d, _ in sets if d is not None}
    for _ in sets:
        for a, s in sets:
            for b, t in sets:
                if a is not None and b is not None and s and t and 100 * len(s & t) >= 80 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    return sorted((-1 if d is None else d, len(s), -1 if d is None else group[d]) for d, s in sets)


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    rows = _documents()
    got = near_duplicate_groups(_frame(spark, rows), size).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, -1 if r.component_id is None else r.component_id)
                  for r in got) == _near(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_document_of_each_near_group_stays(spark):
    rows = _documents()
    left = drop_near_duplicates(_frame(spark, rows))
    assert left.columns == ["doc_id", "text", "kept", "root"]
    want = {d for d, _, c in _near(rows, 5) if d == c}
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in left.collect()) == sorted(want)


def test_a_crowd_that_meets_without_links_takes_few_jobs(spark):
    """Texts that share 100 words and differ in 20 meet in most buckets, and none are linked."""
    rng = random.Random(6)
    rows = [(i, " ".join([f"w{k}" for k in range(100)] + rng.sample([f"x{k}" for k in range(1000)], 20))) for i in range(300)]
    spark.sparkContext.setJobGroup("crowd", "near duplicates of a crowd")
    try:
        groups = near_duplicate_groups(_frame(spark, rows), 1).collect()
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("crowd"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert all(r.kept for r in groups) and len(groups) == 300
    assert jobs < 90, jobs


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 140)}


@pytest.mark.parametrize("id_bytes", [16, 1])
def test_exact_duplicates_even_when_identifiers_collide(spark, id_bytes):
    """With one-byte identifiers most chunks share one, so contents must decide."""
    rows = _documents()
    got = exact_duplicates(_frame(spark, rows), id_bytes).collect()
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows]
    want = []
    for (doc_id, _), text in zip(rows, bare):
        group = [(-len(t or ""), d is None, d or 0) for (d, t), b in zip(rows, bare) if b == text]
        want.append((-1 if doc_id is None else doc_id, -1 if min(group)[1] else min(group)[2], len(group),
                     hashlib.sha256(text.encode()).hexdigest()))
    assert sorted((-1 if r.doc_id is None else r.doc_id, -1 if r.keep_id is None else r.keep_id, r.group_size, r.text_sha256)
                  for r in got) == sorted(want)
    assert sum(r.kept for r in got) == len(set(bare))
    assert keep_rows(_frame(spark, rows), exact_duplicates(_frame(spark, rows))).count() == len(set(bare))


@pytest.mark.parametrize("most_segments", [20_000, 1])
def test_repeated_passages_equal_brute_force(spark, most_segments):
    """Both ways of comparing segments: by blocks, and by digests for crowded anchors."""
    rng, length = random.Random(5), 40
    passage = "".join(rng.choices("abcdé ", k=70))
    rows = ODD + [(i, "".join(rng.choices("abcdé ", k=rng.randint(0, 150))) + rng.choice(["", passage, passage[9:60]])
                   + "".join(rng.choices("abcd", k=rng.randint(0, 60)))) for i in range(40)]
    rows += [rows[-1], (950, "x" * 130), (951, "ab" * 30)]
    texts = [(t or "").encode() for _, t in rows]
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    want = []
    for (doc_id, _), t in zip(rows, texts):
        gone = [any(seen[t[i:i + length]] > 1 for i in range(max(0, at - length + 1), min(at, len(t) - length) + 1)) for at in range(len(t))]
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((-1 if doc_id is None else doc_id, sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    got = remove_repeated(_frame(spark, rows), length, most_segments).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)


def test_empty_tables(spark):
    none = _frame(spark, ODD).limit(0)
    assert near_duplicate_groups(none).count() == exact_duplicates(none).count() == remove_repeated(none).count() == 0


def test_parity_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    random = np.random.default_rng(3)
    for size in (0, 1, 50, 3000):
        a, b = random.integers(0, 1 << 63, (2, size), dtype=np.uint64)
        b[:size // 2] = a[:size // 2]
        bits = np.bitwise_count((parity_sketch(a) ^ parity_sketch(b)).view(np.uint64)).sum()
        assert bits <= len(np.setxor1d(a, b))
        assert size != 50 or bits > 25
