"""Decontamination, toxicity, page text and the whole pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from resalekit.llm import decontaminate, page_text, toxicity
from resalekit.llm.components import connected_components

QUESTION = "Anna walks 12 km in 3 hours and then rests under the old tree before she meets Peter at the gate of the town."


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_benchmark_items_are_found_also_with_other_numbers_and_names(spark):
    other = "Some text first. " + QUESTION.replace("12", "15").replace("Peter", "Robert") + " And more after it."
    docs = [(1, QUESTION), (2, other), (3, "Nothing of the kind is written in this text, which is long enough."), (4, None), (5, ""), (None, QUESTION)]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, QUESTION), (8, "too short"), (7, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 9), (2, 9)}


def test_benchmark_items_are_found_when_names_that_open_sentences_changed(spark):
    # questions made up for the test
    ages = "{} is {} years old. {} is {} years older than {}. {} is twice as old as {}. How old is {}?"
    fruit = "{a} has {n} apples. {b} has {m} more apples than {a}. How many apples does {b} have?"
    items = [(1, ages.format("Alice", 7, "Bob", 3, "Alice", "Carol", "Bob", "Carol")), (2, fruit.format(a="Tom", b="Mia", n=5, m=3))]
    docs = [
        (1, ages.format("Erik", 9, "Jane", 4, "Erik", "Paul", "Jane", "Paul")),
        (2, fruit.format(a="Lena", b="Omar", n=8, m=2)),
        (3, "Rome has 5 bridges. Some of them are older than the town. How many people cross them every day?"),
    ]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.covered for r in found.collect()} == {(1, 1): 1.0, (2, 2): 1.0}


def test_lists_of_other_numbers_or_names_are_not_benchmark_items(spark):
    pick = random.Random(2)
    numbers = lambda n: " ".join(str(pick.randrange(10**6)) for _ in range(n))
    names = lambda n: " ".join("".join(pick.choice("abcdefg") for _ in range(6)).capitalize() for _ in range(n))
    items = [(1, numbers(12)), (2, names(12)), (3, "Who is Anna?"), (4, "")]  # made up
    docs = [(1, numbers(100_000)), (2, names(40)), (3, f"{numbers(9)} {items[0][1]} {numbers(9)}"), (4, items[1][1]), (5, "Who is Anna?"), (6, "Who is Peter?")]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3, 1), (4, 2), (5, 3)}


def test_benchmark_items_are_found_in_lower_case(spark):
    item = "The train is late. We wait at the gate. They sell hot tea. It costs less than a ticket. Was it worth the money?"  # made up
    found = decontaminate.contaminated(spark.createDataFrame([(1, item.lower())], "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [r.covered for r in found.collect()] == [1.0]


def test_toxicity_learns_words_and_scores_every_row(spark):
    pick = random.Random(4)
    plain = [f"{a}{b}" for a in ("mo", "la", "ti", "su", "re") for b in ("ran", "dol", "pim", "kes", "vun")]
    rows = []
    for i in range(1500):
        text = [pick.choice(plain) for _ in range(30)]
        if i % 4 == 0:
            text[pick.randrange(30)] = pick.choice(["grobkopf", "grobsack"])  # made-up insults
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows + [(2000, None), (2001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1500)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    unseen = [i for i in range(1500) if found[i].held_out]
    assert np.mean([found[i].predicted == (i % 4 == 0) for i in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 1502


def test_toxicity_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [r.score for r in toxicity.toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()] == [0.0]


@pytest.mark.parametrize("article", [True, False])
def test_page_text_leaves_out_the_template(spark, article):
    tag = "article" if article else "div"
    page = "<html><body><header>Site</header><div>Welcome to our site</div><{t}><h1>T{i} &amp; more</h1><p>Text  of <b>page</b> {i}<p>and its own end {i}</{t}><div class='comments'>Nice {i}</div><div>All rights reserved</div><foot"
    rows = [(i, f"http://a.org/x/{i}", page.format(t=tag, i=i)) for i in range(6)] + [(10, None, None), (11, "b", "")]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"T{i} & more\nText of page {i}\nand its own end {i}" for i in range(6)}, 10: "", 11: ""}


def page_texts(spark, pages):
    rows = [(i, f"http://a.org/x/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_page_text_outside_an_article_element_stays(spark):
    page = "<main><div>Welcome to us</div><div><p>The long story of town {i}<p>and how it went on in {i}</div><article>Read this next</article></main>"
    assert page_texts(spark, [page.format(i=i) for i in range(4)]) == [f"The long story of town {i}\nand how it went on in {i}" for i in range(4)]


def test_an_article_keeps_a_passage_that_others_repeat(spark):
    page = "<div>Welcome</div><article><p>The long story of town {i}<p>A known saying</article>"
    assert page_texts(spark, [page.format(i=i) for i in range(4)]) == [f"The long story of town {i}\nA known saying" for i in range(4)]


def test_short_pages_under_a_large_menu_and_copies_lose_the_template(spark):
    page = "<nav>" + "<p>Menu entry" * 20 + "</nav><div>Welcome</div><p>Story of town {i}</p>"
    towns = [0, 1, 1, 1, 1, 2]
    assert page_texts(spark, [page.format(i=i) for i in towns]) == [f"Story of town {i}" for i in towns]


def test_class_names_count_as_a_whole(spark):
    page = (
        "<article><h1>Town {i}</h1><div class='notice-board-history'>The board of {i}</div><p class='share-prices'>Shares of {i}</p>"
        "<div class='share-buttons'>Send {i}</div><div class='cookieNotice'>We use {i} cookies</div><div id='comment-{i}'>Nice {i}</div></article>"
    )
    assert page_texts(spark, [page.format(i=i) for i in range(4)]) == [f"Town {i}\nThe board of {i}\nShares of {i}" for i in range(4)]


def test_main_is_the_article_of_a_page_without_one(spark):
    page = "<div>Welcome</div><main><h1>Town {i}</h1><p>The long story of town {i} and of how it went on in {i}</p><h2>Weather</h2><p>No warnings.</main><div>All rights reserved</div>"
    assert page_texts(spark, [page.format(i=i) for i in range(4)]) == [f"Town {i}\nThe long story of town {i} and of how it went on in {i}\nWeather\nNo warnings." for i in range(4)]


def test_common_lines_are_a_longest_common_subsequence():
    pick = random.Random(3)
    for _ in range(500):
        a, b = ([pick.randrange(4) for _ in range(pick.randrange(9))] for _ in range(2))
        size = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                size[i + 1][j + 1] = size[i][j] + 1 if x == y else max(size[i][j + 1], size[i + 1][j])
        found, rest = page_text.common_lines(a, b), iter(b)
        assert len(found) == size[-1][-1] and all(a[i] in rest for i in found)


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "n_pieces", "pieces", "exact"]
