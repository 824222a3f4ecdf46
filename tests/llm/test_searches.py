"""Vector search, ranked lexical search and fill-in-the-middle against plain restatements of their rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from resalekit.llm import fill_in_middle, lexical_search, vector_search


def rows(frame) -> list[tuple]:
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("block_bytes", [1 << 24, 4000])
def test_nearest_vectors_equal_a_full_comparison(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", block_bytes)
    random_ = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in random_.normal(0, 0.3, 8)]) for i in range(700)]
    vectors += [(i, vectors[100][1]) for i in range(700, 1100)]  # one vector many times: ties go to the smaller id
    vectors += [(1100, [0.5] * 3), (1101, []), (1102, [2.0**70] * 2)]
    odd = [(1150, None), (1200, [0.1, None]), (1250, [math.nan] * 8), (1300, [math.inf, 1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumns({"id": F.lit("x"), "vector": F.lit(1), "score": F.lit(2)})
    found = rows(vector_search.nearest_vectors(table.where("vec_id % 50 = 0"), table, k=5))
    whole = {i: [min(math.floor(256 * x), 2**53) for x in v] for i, v in vectors}
    expected = []
    for i in range(0, 1101, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)
        expected += [(i, rank, j, score) for rank, (score, j) in enumerate(scores[:5], 1)]
    small = [r[:3] + (-e[3],) for r, e in zip(found, expected) if abs(e[3]) < 2**53]
    assert len(found) == len(expected) and [r[:3] for r in found] == [e[:3] for e in expected]
    assert len(small) > 80 and all(r[3] == -e[3] for r, e in zip(found, expected) if abs(e[3]) < 2**53)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert rows(vector_search.nearest_vectors(table, table)) == [(0, 1, 1, 32768), (1, 1, 0, 32768)]
    assert rows(vector_search.nearest_vectors(table.limit(0), table)) == rows(vector_search.nearest_vectors(table, table.limit(0))) == []


def test_lexical_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_ROWS", 150)
    monkeypatch.setattr(lexical_search, "_STRETCH", 50)
    pick = random.Random(8)
    vocabulary = ["".join(pick.choice("abcdeéß9") for _ in range(pick.randint(1, 4))) for _ in range(80)]
    texts = [pick.choice([" ", "-", "\n"]).join(pick.choices(vocabulary, range(80, 0, -1), k=pick.randint(0, 60))) for _ in range(500)]
    texts += [texts[7]] * 200 + [None, "", " .,! ", "ÀB aB Ab", vocabulary[0] * 3000, (vocabulary[1] + " ") * 4000]
    asked = [(1, texts[7]), (2, "AB ab ÀB"), (3, None), (4, "nowhere"), (5, "- -"), (5, texts[9]), (None, texts[7].upper().replace("É", "é"))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")

    def terms(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    held = [terms(t) for t in texts]
    n_docs, n_terms = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    expected = []
    for item, text in asked:
        scores = []
        for i, h in enumerate(held):
            m = 75 + 25 * sum(h.values()) * n_docs // n_terms
            score = 0
            for term, times in terms(text).items():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in x for x in held) + 1)))
                score += times * weight * (10**9 * h[term] // (1000 * h[term] + 12 * m))
            scores.append((-score, i))
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1) if s < 0]
    key = lambda r: (r[0] or 0, *r[1:])
    found = lexical_search.lexical_search(docs, spark.createDataFrame(asked, "item_id long, text string")).collect()
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert lexical_search.lexical_search(docs.limit(0), spark.createDataFrame(asked, "item_id long, text string")).count() == 0
    assert lexical_search.lexical_search(docs, docs.limit(0).withColumnRenamed("doc_id", "item_id")).count() == 0


@pytest.mark.parametrize("window, batch", [(1 << 20, 1 << 24), (7, 40)])
def test_fill_in_middle_moves_the_middle_and_restores_every_text(spark, monkeypatch, window, batch):
    monkeypatch.setattr(fill_in_middle, "_WINDOW", window)
    monkeypatch.setattr(fill_in_middle, "_BATCH", batch)
    pick = random.Random(6)
    texts = ["".join(pick.choice("ab é日🎉\n<P>S") for _ in range(pick.randint(0, 30))) for _ in range(300)]
    texts += [None, "", "x", "has <P> inside", "<M>", "<", "日本語🎉" * 5, "a" * 5000, "a" * 5000]
    table = [(i, t, "f", "o") for i, t in enumerate(texts)] + [(None, "no id here", None, None), (5, texts[5], "f", "o")]
    moved = fill_in_middle.fill_in_middle(spark.createDataFrame(table, "doc_id long, text string, form string, output string"))
    found = fill_in_middle.restore(moved).collect()
    expected = []
    for i, text, *_ in table:
        text, digest = text or "", hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected.append((i, len(text), "plain", None, None, text, text))
        elif h[3] % 100 < 20:
            expected.append((i, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}", text))
        else:
            expected.append((i, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}", text))
    assert [tuple(r) for r in found] == expected and {r.form for r in found} == {"plain", "spm", "psm"}
    assert fill_in_middle.restore(moved.limit(0)).count() == 0
