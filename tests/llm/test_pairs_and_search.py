"""Linked documents, benchmark leaks and top-k search against brute-force versions, on made-up rows."""

import re
import time

import numpy as np
from pyspark.sql import functions as F

from sendwise.llm.decontamination import find_leaks
from sendwise.llm.ngram_join import link_documents
from sendwise.llm.top_k import top_k


def _words(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def _brute_groups(rows, size, share):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= share * len(a | sets[j]) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    lowest = {g: min(rows[k][0] for k in range(len(rows)) if label[k] == g) for g in set(label)}
    return sorted((rows[k][0], len(sets[k]), lowest[label[k]]) for k in range(len(rows)))


def test_links_equal_brute_force(documents):
    rows, n = [(900, None), (901, ""), (902, " \t"), (903, "one two"), (904, "ONE two"), (905, "one")], 0
    for seed, length in enumerate((6, 12, 40, 40, 200, 900)):
        words = _words(seed, length)
        for changes in range(0, 12, 1 + length // 200):
            changed = list(words)
            for at in np.random.default_rng(changes).integers(0, length, changes):
                changed[at] = f"new{n}"
            rows.append((n, " ".join(changed)))
            n += 1
    rows += [(n + k, rows[8][1]) for k in range(30)]
    for size, share in ((4, 85), (5, 80)):
        got = sorted(map(tuple, link_documents(documents(rows), size, (share, 100)).collect()))
        assert got == _brute_groups(rows, size, share)


def test_links_of_no_documents(documents):
    assert link_documents(documents([])).collect() == []


def test_leaks_are_found_and_clean_documents_left(spark, documents):
    question, answer = " ".join(_words(1, 25)), " ".join(_words(2, 12))
    items = spark.createDataFrame([(7, question, answer), (8, None, ""), (9, " ".join(_words(3, 25)), " ".join(_words(4, 12)))], "item_id long, question string, answer string")
    around = " ".join(_words(5, 400))
    docs = documents([(1, f"{around} {question.upper()} {answer} {around}"), (2, around), (3, None), (4, ""), (5, f"{question} {around}"), (1, around)])
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(1, 7)]
    assert find_leaks(docs, items.limit(0)).collect() == []


def test_leaks_touched_by_other_text(spark, documents):
    question, answer, around = (" ".join(f"é{w}" for w in _words(k, n)) for k, n in ((1, 25), (2, 3), (5, 400)))
    items = spark.createDataFrame([(7, f"¿{question}?", f"{answer}.")], "item_id long, question string, answer string")
    docs = documents(
        [
            (1, f"{around} ({question}?) {answer}.%%% {around}"),
            (2, f"{around} {question.replace(' ', '*** ')} «{answer}…» {around}"),
            (3, f"{around} {question} {answer}and {around}"),
            (4, f"{around} {answer} {around}"),
            (5, f"{around} {question} {answer} {around}".upper()),
        ]
    )  # marks and run-on words are made up for the test
    found = {r.doc_id: (r.question_overlap, r.answer_overlap) for r in find_leaks(docs, items).collect()}
    assert found == {1: (1.0, 1.0), 2: (1.0, 1.0), 3: (1.0, 0.0), 5: (1.0, 1.0)}


def test_a_question_without_its_short_answer_is_no_leak(spark, documents):
    question, around = " ".join(_words(1, 25)), " ".join(_words(5, 400))
    items = spark.createDataFrame([(7, question, "forty two"), (8, question, "seven")], "item_id long, question string, answer string")
    docs = documents([(1, f"{around} {question} {around}"), (2, f"{around} {question} forty {around}"), (3, f"{question} forty two {around}"), (4, f"{question} seventh")])
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(3, 7), (4, 8)]


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(0, 0.2, (300, 16)))]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)]  # ties
    vectors += [(5, vectors[5][1]), (400, None), (401, [float("nan")] * 16), (402, [None] + [0.1] * 15), (None, vectors[1][1]), (420, [0.5, -0.5])]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors], "vec_id long, embedding array<float>, rank int").repartition(3)
    good = [(i, np.floor(np.pad(np.float32(v).astype(float), (0, 16 - len(v))) * 64)) for i, v in vectors if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    want = []
    for n, (i, q) in enumerate(good):
        if i % 20 == 0:
            scores = sorted((-int(q @ v), j) for m, (j, v) in enumerate(good) if m != n)[:20]
            want += [(i, r, j, -s) for r, (s, j) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_k(table, F.col("vec_id") % 20 == 0).collect())) == sorted(want)
    assert top_k(table.limit(0), F.col("vec_id") % 20 == 0).collect() == []
    assert top_k(table.where("vec_id = 20"), F.col("vec_id") % 20 == 0).collect() == []


def _shuffles(spark) -> set[str]:
    """Numbers of the shuffles that have files on this machine's disk."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return set(re.findall(r"/shuffle_(\d+)_", disk.getAllFiles().mkString("\n")))


def test_linking_removes_its_shuffle_files(spark, documents):
    docs = documents([(i, " ".join(f"word{(i // 2 * 7 + k) % 90}" for k in range(40))) for i in range(60)])
    before = _shuffles(spark)
    link_documents(docs)
    for _ in range(50):  # files are removed in the background
        left = _shuffles(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert len(left) <= 2  # a task of a cancelled stage may write its file after the removal
