"""Terms inside compounds and misspelt terms, against plain searches over the same articles."""

from __future__ import annotations

import random
import unicodedata
from collections import defaultdict

from kfoodtext.operators import surface
from kfoodtext.operators.surface import misspelt_terms, terms_in_text
from kfoodtext.operators.tagging import tag_articles
from kfoodtext.plans import lexicon as jobs
from kfoodtext.sources.tables import read_table


def word_letter(c):
    return "가" <= c <= "힣" or (c.isascii() and c.isalpha())


def occurrences(text, categories):
    found = [(at, at + len(word)) for word in categories for at in range(len(text)) if text.startswith(word, at)]
    for start, stop in found:
        if any(a <= start and stop <= b and (a, b) != (start, stop) for a, b in found):
            continue
        left, right = start, stop
        while left > 0 and word_letter(text[left - 1]):
            left -= 1
        while right < len(text) and word_letter(text[right]):
            right += 1
        yield start, text[start:stop], text[left:right], categories[text[start:stop]]


def test_words_in_text_equal_a_naive_search(spark):
    pick = random.Random(2)
    words = ["납", "납김치", "김치", "E콜리", "김치 찌개", "치즈", "치즈-볼", "123", "가나가"]
    entries = spark.createDataFrame([(i + 1, " dish ", word + " " * (i % 2)) for i, word in enumerate(words)], "ordinal int, category string, word string")
    categories = {word: "dish" for word in words if len(word) > 1 and word != "123"}
    texts = ["", None, "가나가나가", *("".join(pick.choices([*words, " ", "은", "!", "x", "가", "-볼"], k=12)) for _ in range(200))]
    articles = spark.createDataFrame([(f"u{i}", text) for i, text in enumerate(texts * 2)], "uid string, content string")
    want = {(f"u{i}", *row) for i, text in enumerate(texts * 2) if text for row in occurrences(text, categories)}
    found = [tuple(r) for r in terms_in_text(articles, entries).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert terms_in_text(articles, entries.limit(0)).count() == 0


def test_terms_in_article_bodies(spark, small_dir):
    rows = jobs.lexicon_terms_in_compounds(spark, small_dir).collect()
    bodies = defaultdict(set)
    for r in read_table(spark, small_dir, "news_articles").collect():
        bodies[r.uid].add(r.content)
    assert rows and all(any((t or "").startswith(r.word, r.start) for t in bodies[r.uid]) for r in rows)
    assert any(r.word != r.compound for r in rows)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) <= 1 and any(
        (a[i + 1 :] if len(a) == len(b) else a[i:]) == b[i + 1 :] and a[:i] == b[:i] for i in range(len(b))
    )


def test_misspelt_terms_equal_an_edit_distance(spark, small_dir):
    articles, lexicon = read_table(spark, small_dir, "news_articles"), jobs.lexicon(spark, small_dir)
    # Slips made up for the test: a vowel changed, a final consonant added, a Latin letter lost.
    terms = {r.term: r.category for r in lexicon.collect() if r.term}
    slips = [unicodedata.normalize("NFC", unicodedata.normalize("NFD", t)[:-1]) for t in sorted(terms)[:40]] + ["é" + t for t in sorted(terms)[:9]]
    extra = spark.createDataFrame([("slips", " ".join(slips)), ("more", slips[0])], "uid string, content string")
    tags = tag_articles(articles.select("uid", "content").unionByName(extra))
    uids, words = defaultdict(set), set()
    for r in tags.collect():
        for t in r.tags:
            uids[t.token].add(r.uid)
            if t.tag in ("NNG", "SL") and t.token not in terms:
                words.add(t.token)
    units = {t: unicodedata.normalize("NFD", t) for t in words | set(terms)}
    by_length = defaultdict(list)
    for term in terms:
        if len(units[term]) >= 4:
            by_length[len(units[term])].append(term)
    want = {
        (word, term, terms[term], len(uids[word]), len(uids.get(term, ())))
        for word in words for n in (-1, 0, 1) for term in by_length[len(units[word]) + n] if one_edit(units[word], units[term])
    }
    found = [tuple(r) for r in misspelt_terms(tags, lexicon).collect()]
    assert len(found) == len(want) > 20 and set(found) == want


def test_many_found_words_are_handed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(surface, "_FRAME_ROWS", 2)
    articles = spark.createDataFrame([(str(i), "김치국 김치") for i in range(5)], "uid string, content string").coalesce(1)
    entries = spark.createDataFrame([(1, "dish", "김치")], "ordinal int, category string, word string")
    assert surface.terms_in_text(articles, entries).count() == 10


def test_a_very_long_word_is_no_slip(spark):
    tags = [("u", [("김치지", "NNG"), ("a" * 100_000, "SL")])]
    tagged = spark.createDataFrame(tags, "uid string, tags array<struct<token:string,tag:string>>")
    lexicon = spark.createDataFrame([("김치", "dish")], "term string, category string")
    assert misspelt_terms(tagged, lexicon).collect() == []
    lexicon = spark.createDataFrame([("김치자", "dish")], "term string, category string")
    assert [r.token for r in misspelt_terms(tagged, lexicon).collect()] == ["김치지"]
