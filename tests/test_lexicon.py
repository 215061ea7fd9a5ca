"""Lexicon building, checks and matching, against hand cases and brute force."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from kfoodtext.functions.text import normalize_term
from kfoodtext.operators.lexicon import (
    annotate_tokens,
    build_lexicon,
    lexicon_conflicts,
    lexicon_lookup,
    lexicon_quality_report,
    phrase_matches,
    with_row_matches,
)
from kfoodtext.plans import lexicon as lexicon_jobs
from kfoodtext.sources.lexicon import read_lexicon_tsv
from kfoodtext.sources.tables import read_table
from kfoodtext.sources.tagged import normalize_tag_table, tag_elements
from tests import brute

# A made-up lexicon with a padded category, a repeated word, nested terms and
# a word that normalises to nothing.
ENTRIES = [
    (1, "district", "강남구"), (2, "ingredient", "국수"), (3, "ingredient", "사과"),
    (4, "ingredient", "고등어"), (5, "chemical", "클로르피리포스"), (6, "chemical", "클로르피리포스-메틸"),
    (7, " radiation ", "세슘"), (8, "microbe", "대장균"), (9, "microbe", "바실러스 세레우스"),
    (10, "city", "수원시"), (11, "dish", "국수"), (12, "dish", "김치"),
    (13, "district", "강남구"), (14, "chemical", "123"), (15, "ingredient", "rewh"),
]


def entries(spark, rows=ENTRIES):
    return spark.createDataFrame(rows, "ordinal int, category string, word string")


def test_normalize(spark):
    cases = {"비 에치 씨": "비에치씨", "과.채주스": "과채주스", "2,4-D": "D", "café": "caf", "123": "",
             "ㅋㅋ": "", brute.nfd("김치"): "", "Rewh": "Rewh"}
    df = spark.createDataFrame([(k,) for k in cases], "w string")
    got = {r.w: r.n for r in df.select("w", normalize_term(F.col("w")).alias("n")).collect()}
    assert got == cases


def test_build_last_listing_wins_under_any_partitioning(spark):
    for parts in (1, 3, 7):
        lex = {r.term: (r.category, r.ordinal) for r in build_lexicon(entries(spark).repartition(parts)).collect()}
        assert len(lex) == 13 and lex["국수"] == ("dish", 11) and lex["세슘"] == ("radiation", 7)
        assert lex[""] == ("chemical", 14) and lex["강남구"] == ("district", 13)


def test_conflicts_and_quality(spark):
    conflicts = {r.term: (r.categories, r.winner, r.n_rows) for r in lexicon_conflicts(entries(spark)).collect()}
    assert conflicts == {"국수": (["dish", "ingredient"], "dish", 2)}
    issues = {(r.ordinal, r.issue) for r in lexicon_quality_report(entries(spark)).collect()}
    assert issues == {(6, "normalised"), (9, "normalised"), (7, "padded_category"), (14, "empty_term"),
                      (2, "overridden"), (1, "overridden")}


def test_phrase_matches_prefer_longest(spark):
    tags = [(t, "NNG") for t in ["사과", "에서", "클로르피리포스", "-", "메틸", "바실러스", "세레우스", "123", "국수"]]
    df = spark.createDataFrame([("u", tags), ("u", tags)], "uid string, tags array<struct<token:string,tag:string>>")
    got = {r.pos: (r.n_tokens, r.term, r.category) for r in phrase_matches(df, build_lexicon(entries(spark))).collect()}
    assert got == {0: (1, "사과", "ingredient"), 2: (3, "클로르피리포스메틸", "chemical"),
                   5: (2, "바실러스세레우스", "microbe"), 8: (1, "국수", "dish")}
    single = {r.pos for r in annotate_tokens(tag_elements(df), build_lexicon(entries(spark))).collect()}
    assert single == {0, 2, 8}


def test_phrase_matches_brute_force(spark, data_dir):
    lex_rows = [tuple(r) for r in read_table(spark, data_dir, "lexicon_entries").select("ordinal", "category", "word").collect()]
    terms = brute.matchable_terms(brute.lexicon(lex_rows))
    expected = defaultdict(dict)
    tagged = normalize_tag_table(read_table(spark, data_dir, "tagged_articles"))
    for r in tagged.collect():
        for pos, m in brute.longest_matches([t.token for t in r.tags], terms).items():
            prev = expected[r.uid].get(pos)
            if prev is None or (-m[0], m[1]) < (-prev[0], prev[1]):
                expected[r.uid][pos] = m
    want = {(u, p, *m) for u, d in expected.items() for p, m in d.items()}
    got = {(r.uid, r.pos, r.n_tokens, r.term, r.category) for r in lexicon_jobs.annotate_phrases(spark, data_dir).collect()}
    assert want and got == want


def test_in_row_matcher_equals_join_matcher(spark, data_dir):
    lex = lexicon_jobs.lexicon(spark, data_dir)
    tagged = normalize_tag_table(read_table(spark, data_dir, "tagged_articles"))
    toks = tagged.select("uid", F.transform("tags", lambda t: t["token"]).alias("tokens"))
    per_list = with_row_matches(toks, "tokens", lexicon_lookup(lex)).select("uid", F.explode("matches").alias("m"))
    # Lists of one uid that match differently at a start reduce as the join matcher does.
    best = F.min_by(F.col("m"), F.struct(-F.col("m.n_tokens"), F.col("m.term")))
    in_row = per_list.groupBy("uid", F.col("m.pos").alias("p")).agg(best.alias("m")).select(
        "uid", "m.pos", "m.n_tokens", "m.term", "m.category"
    )
    joined = phrase_matches(tagged, lex)
    assert in_row.exceptAll(joined).count() == 0 and joined.exceptAll(in_row).count() == 0


def test_lexicon_file_reader(spark, scratch):
    path = f"{scratch}/lexicon.tsv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("word\tcategory\n김치\tdish\n세슘\t radiation\n김치\tingredient\n")
    rows = [tuple(r) for r in read_lexicon_tsv(spark, path).orderBy("ordinal").collect()]
    assert rows == [(1, "dish", "김치"), (2, "radiation", "세슘"), (3, "ingredient", "김치")]
    assert {r.term: r.category for r in build_lexicon(read_lexicon_tsv(spark, path)).collect()} == {
        "김치": "ingredient", "세슘": "radiation"}


def test_lexicon_in_several_quoted_files(spark, scratch):
    files = {
        "a.tsv": 'category\tword\n"dish"\t"김치 ""특"""\n"\u00a0city "\t"a\tb\nc"\n',
        "b.tsv": '\ufeff"word"\t"category"\n""\t"dish"\n"세슘 "\t"radiation"\n',
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    rows = sorted(tuple(r) for r in read_lexicon_tsv(spark, scratch).collect())
    assert rows == [(1, "dish", '김치 "특"'), (2, "city", "a\tb\nc"), (3, "dish", ""), (4, "radiation", "세슘 ")]
