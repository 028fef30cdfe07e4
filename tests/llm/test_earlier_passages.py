"""Passages that smaller doc_ids have, against brute force over small made-up texts."""

import random
import re

import pytest

from emporia.llm.earlier_passages import remove_earlier_passages


def _brute(rows, width):
    cut = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first = {}
    for d, words in cut:
        for i in range(len(words) - width + 1):
            if d is not None:
                key = tuple(words[i:i + width])
                first[key] = min(first.get(key, d), d)
    out = []
    for d, words in cut:
        gone = set()
        for i in range(len(words) - width + 1):
            if d is not None and first[tuple(words[i:i + width])] < d:
                gone.update(range(i, i + width))
        out.append((-1 if d is None else d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def _rows():
    rng = random.Random(8)
    words = ["".join(rng.choices("abCDé", k=rng.randint(1, 4))) for _ in range(60)]
    passages = [rng.choices(words, k=k) for k in (12, 13, 14, 20, 45)]
    rows = []
    for i in range(80):
        text = rng.choices(words, k=rng.randint(0, 40))
        for _ in range(rng.choice([0, 1, 2])):
            at = rng.randint(0, len(text))
            text[at:at] = rng.choice(passages)
        rows.append((i * 3 % 80, rng.choice([" ", "\n", "  \t"]).join(text) + rng.choice(["", " "])))
    low = " ".join(passages[-1]).lower()
    return rows + [(200, rows[0][1]), (200, rows[1][1]), (201, None), (202, ""), (203, " \n "), (None, rows[2][1]),
                   (None, rows[2][1]), (204, low), (205, "a " * 50), (-4, "a " * 30)]


@pytest.mark.parametrize("width", [8, 13])
def test_equals_brute_force(spark, width):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, hash string")
    got = remove_earlier_passages(docs, width).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == _brute(rows, width)


def test_a_text_longer_than_a_slice_and_an_empty_table(spark):
    rng = random.Random(9)
    long = [str(rng.randrange(10 ** 6)) for _ in range(200_000)]
    rows = [(1, " ".join(long)), (2, " ".join(long[150_000:150_100])), (3, "x " + " ".join(long[5:17]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_earlier_passages(docs).collect()}
    assert got == {1: (200_000, 0), 2: (100, 100), 3: (13, 0)}
    assert remove_earlier_passages(docs.limit(0)).count() == 0
