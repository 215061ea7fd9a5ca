"""Reports over rule-tagged article bodies and lexicon gaps, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from kfoodtext.operators.tagging import RuleAnalyser
from kfoodtext.plans import articles as article_jobs
from kfoodtext.plans import corpus as corpus_jobs
from kfoodtext.plans import lexicon as lexicon_jobs
from kfoodtext.plans import tagging as tagging_jobs
from kfoodtext.sources.tables import read_table
from kfoodtext.sources.tagged import normalize_tag_table
from tests import brute


@pytest.fixture(scope="module")
def tagged_rows(spark, data_dir):
    analyser = RuleAnalyser()
    return [(r.uid, r.media, r.content, analyser.pos(r.content or ""))
            for r in read_table(spark, data_dir, "news_articles").collect()]


def test_tagged_text_lines(spark, data_dir, tagged_rows):
    want = sorted((uid, " ".join(f"{t}_{g}" for t, g in tags).strip()) for uid, _, _, tags in tagged_rows)
    got = sorted((r.uid, r.line) for r in tagging_jobs.article_tagged_text(spark, data_dir).collect())
    assert got == want


def test_vocabulary_and_top_nouns(spark, data_dir, tagged_rows):
    rows, tokens, vocab, nouns = Counter(), Counter(), defaultdict(set), defaultdict(Counter)
    for _, media, _, tags in tagged_rows:
        rows[media] += 1
        tokens[media] += len(tags)
        vocab[media].update(t for t, _ in tags)
        nouns[media].update(t for t, g in tags if g == "NNG")
    got = {r.media: (r.n_rows, r.n_tokens, r.n_distinct_tokens) for r in article_jobs.distinct_tokens_per_media(spark, data_dir).collect()}
    assert got == {m: (rows[m], tokens[m], len(vocab[m])) for m in rows}
    got = {(r.media, r.rank): (r.token, r.n) for r in article_jobs.top_nouns_per_media(spark, data_dir).collect()}
    want = {}
    for m, c in nouns.items():
        for rank, (tok, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20], 1):
            want[(m, rank)] = (tok, n)
    assert got == want


def test_annotate_articles(spark, data_dir, tagged_rows):
    entries = [tuple(r) for r in read_table(spark, data_dir, "lexicon_entries").select("ordinal", "category", "word").collect()]
    terms = brute.matchable_terms(brute.lexicon(entries))
    want = set()
    for uid, _, _, tags in tagged_rows:
        for pos, (tok, tag) in enumerate(tags):
            term = brute.normalize(tok)
            if term in terms:
                want.add((uid, pos, tok, tag, term, terms[term]))
    got = {tuple(r) for r in lexicon_jobs.annotate_articles(spark, data_dir).collect()}
    assert want and got == want


def test_content_word_count(spark, data_dir, tagged_rows):
    import re

    want = Counter(w for _, _, c, _ in tagged_rows if c is not None for line in re.split(r"\r\n|\r|\n", c) for w in line.split(" "))
    got = {r.word: r["count"] for r in article_jobs.content_word_count(spark, data_dir).collect()}
    assert got == dict(want)


def test_unmatched_frequent_nouns(spark, data_dir):
    entries = [tuple(r) for r in read_table(spark, data_dir, "lexicon_entries").select("ordinal", "category", "word").collect()]
    lex = brute.lexicon(entries)
    lists = {(r.uid, tuple((t.token, t.tag) for t in r.tags))
             for r in normalize_tag_table(read_table(spark, data_dir, "tagged_articles")).collect()}
    uids, n = defaultdict(set), Counter()
    for uid, tags in lists:
        for tok, tag in tags:
            term = brute.normalize(tok)
            if tag in ("NNG", "NNP") and term and term not in lex:
                uids[term].add(uid)
                n[term] += 1
    ranked = sorted(uids, key=lambda t: (-len(uids[t]), -n[t], t))[:100]
    want = [(t, i, len(uids[t]), n[t]) for i, t in enumerate(ranked, 1)]
    got = sorted((tuple(r) for r in corpus_jobs.unmatched_frequent_nouns(spark, data_dir).collect()), key=lambda r: r[1])
    assert got == want
