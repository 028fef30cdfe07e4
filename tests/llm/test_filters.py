"""URL rules, benchmark matches and quality scores on small made-up rows."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from emporia.llm.decontamination import benchmark_matches, clean_documents, widest_step
from emporia.llm.quality import keep_good, score_quality
from emporia.llm.url_rules import DEFAULT_RULES, judge_urls
from emporia.llm.workers import giving_back


def test_the_longest_url_rule_decides(spark):
    urls = ["http://a.EXAMPLE.net/en/1", "https://example.net/de", "http://badexample.net/en/", "http://net", "http://x.net?q=/en/",
            "http://example.com/de/x#y", "http://example.community/de/", "ftp://b.org/fr/", "b.org/fr/", "", None, "http:///en/", "http://a..net/"]
    want = [("example.net/en/", "allow"), ("net/", "block"), ("net/", "block"), (None, "allow"), (None, "allow"),
            ("example.com/de/", "block"), (None, "allow"), ("org/fr/", "allow"), *[(None, "allow")] * 4, ("net/", "block")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()] == want
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_many_rules_are_told_apart_exactly(spark):
    """The cascade needs several levels here; every answer must still be exact."""
    listed = [(f"h{i}.org", "/", "block") for i in range(0, 3000, 3)]
    pages = spark.range(3000).selectExpr("id as page_id", "concat('http://h', id, '.org/') as url")
    rules = spark.createDataFrame(listed, "host string, path string, verdict string")
    for most_bits in (1 << 31, 6000):  # the small limit splits the keys into three parts
        got = judge_urls(pages, rules, most_bits=most_bits).where("verdict = 'block'").collect()
        assert {r.page_id for r in got} == set(range(0, 3000, 3))


def test_parts_of_a_long_list_agree_on_the_longest_rule(spark):
    pages = spark.range(200).selectExpr("id as page_id", "concat('http://a.h', id % 50, '.org/p', id % 7, '/x') as url")
    listed = [(f"h{i}.org", "/", "block") for i in range(40)] + [(f"h{i}.org", f"/p{i % 7}/", "allow") for i in range(0, 50, 2)]
    listed += [(f"a.h{i}.org", "/p", "block") for i in range(0, 50, 3)]
    rules = spark.createDataFrame(listed, "host string, path string, verdict string")
    whole, parts = (sorted(map(tuple, judge_urls(pages, rules, most_bits=n).collect())) for n in (1 << 31, 600))
    want = []
    for i in range(200):
        host, path = f"a.h{i % 50}.org", f"/p{i % 7}/x"
        fit = [(len(h + p), len(h), h + p, v) for h, p, v in listed if ("." + host).endswith("." + h) and path.startswith(p)]
        want.append((i, host, path, *(max(fit)[2:] if fit else (None, "allow"))))
    assert whole == parts == want


def test_benchmark_items_are_found_wherever_they_lie(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    item, short = rng.choices(words, k=50), ["tiny", "item"]
    edited = item[:25] + ["changed"] + item[26:]  # 41 of 51 shingles are shared
    half = item[:25]

    def text(middle):
        return " ".join(rng.choices(words, k=33) + middle + rng.choices(words, k=9))

    rows = [(0, " ".join(item).upper()), (1, text(item)), (2, text(edited)), (3, text(half)), (4, text([])), (5, text(short)),
            (6, None), (7, ""), (None, text(item)), (1, text(item))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(70, " ".join(item)), (71, " ".join(short)), (72, None), (73, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(docs, bench).collect()}
    assert got == {(0, 70): 1.0, (1, 70): 1.0, (2, 70): 41 / 51, (None, 70): 1.0, (5, 71): 1.0}
    assert sorted(r.doc_id for r in clean_documents(docs, bench).collect()) == [3, 4, 6, 7]
    assert benchmark_matches(docs, bench.limit(0)).count() == benchmark_matches(docs.limit(0), bench).count() == 0


def test_items_cut_off_by_the_edge_of_a_text_are_found(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    item, other = rng.choices(words, k=40), rng.choices(words, k=30)
    texts = [item[1:] + other, other + item[:-1], item[1:], item[:20] + item[21:], item[:30], item[:4]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(70, " ".join(item))], "item_id long, text string")
    got = [tuple(r) for r in benchmark_matches(docs, bench).drop("text_key").orderBy("doc_id").collect()]
    assert got == [(0, 70, 0, 40, 35 / 37), (1, 70, 29, 40, 35 / 37), (2, 70, 0, 39, 35 / 36)]
    assert [r.doc_id for r in clean_documents(docs, bench).orderBy("doc_id").collect()] == [3, 4, 5]


def test_clean_texts_stay_when_a_matching_one_shares_their_id(spark):
    item = " ".join(f"w{i}" for i in range(20))
    rows = [(None, item), (None, "clean"), (None, None), (1, item), (1, "a clean text of more than five words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = clean_documents(docs, spark.createDataFrame([(70, item)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)


def test_looked_at_places_never_pass_over_a_similar_window():
    assert widest_step([11, 46], 80) == 5
    assert widest_step([1], 80) == 1


def test_quality_learns_from_labels_outside_the_held_out_fifth(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["the", "river", "was", "calm", "and", "clear"], k=60)) for _ in range(150)]
    bad = ["!!$$ ".join(rng.choices(["BUY", "NOW", "CHEAP"], k=60)) for _ in range(150)]
    rows = [(i, t, 0.5) for i, t in enumerate(good + bad)] + [(800, None, 0.5), (801, "", None), (None, good[0], 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 1), (800, None)], "doc_id long, quality int")
    got = score_quality(docs, labels).collect()
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 300]
    assert len(got) == 303 and 30 < len(held) < 90
    assert all(r.predicted == int(r.doc_id < 150) for r in held)
    assert all(0 <= r.score <= 1 for r in got)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(150))
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_memory_goes_back_after_every_batch_and_task(monkeypatch):
    given = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: given.append(1)))
    batches = [pa.record_batch({"x": [i]}) for i in range(3)]
    assert list(giving_back(lambda rows: (b.slice(0) for b in rows))(iter(batches))) == batches
    assert len(given) == 4


def test_memory_that_numpy_has_freed_goes_back_after_a_task():
    def used():
        with open("/proc/self/smaps_rollup") as lines:
            return sum(int(x.split()[1]) for x in lines if x.startswith("Private_Dirty")) >> 10

    held = []

    def task(rows):
        arrays = [np.ones(10_000) for _ in range(3000)]
        held.append(arrays[-1])  # what lies last in memory keeps the rest from going back by itself
        del arrays
        yield from rows

    before = used()
    assert list(giving_back(task)(iter([]))) == []
    assert used() - before < 100
