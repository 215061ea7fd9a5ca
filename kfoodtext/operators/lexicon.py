"""The lexicon of foods, hazards and places, and matching it against tokens.

A lexicon entry ``(ordinal, category, word)`` gives the term
``normalize_term(word)``; the category is stripped of Unicode white space.
For each term the entry with the greatest ordinal wins. The empty term is kept
in the lexicon but never matches.

Joins against the lexicon are plain equi-joins: the lexicon is a small
aggregated table, so Spark's planner broadcasts it when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle
join otherwise. Only candidate spans built inside each row are joined, so the
big side is never shuffled for matching.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kfoodtext.functions.text import normalize_term, strip_unicode_space

DEFAULT_MAX_TOKENS = 5

# Category groups used by the food hazard reports.
FOOD_CATEGORIES = ("ingredient", "dish")
HAZARD_CATEGORIES = ("chemical", "microbe", "radiation")
PLACE_CATEGORIES = ("district", "city")


def normalized_entries(entries: DataFrame) -> DataFrame:
    """Each entry with ``term`` and stripped ``category``; ``raw_category`` and ``word`` kept."""
    return entries.select(
        "ordinal",
        F.col("word"),
        F.col("category").alias("raw_category"),
        normalize_term(F.col("word")).alias("term"),
        strip_unicode_space(F.col("category")).alias("category"),
    )


def build_lexicon(entries: DataFrame) -> DataFrame:
    """One row per distinct term, the empty term included: ``term, category, ordinal``
    of the entry with the greatest ordinal."""
    winner = F.max_by(F.struct("category", "ordinal"), F.col("ordinal"))
    return (
        normalized_entries(entries)
        .groupBy("term")
        .agg(winner.alias("w"))
        .select("term", F.col("w.category").alias("category"), F.col("w.ordinal").cast("int").alias("ordinal"))
    )


def matchable(lexicon: DataFrame) -> DataFrame:
    """Terms that can match: every term but the empty one."""
    return lexicon.where(F.col("term") != "").select("term", "category")


def lexicon_conflicts(entries: DataFrame) -> DataFrame:
    """Terms listed under more than one stripped category, with the winner."""
    norm = normalized_entries(entries)
    return (
        norm.groupBy("term")
        .agg(
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.max_by("category", "ordinal").alias("winner"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.size("categories") > 1)
    )


def lexicon_quality_report(entries: DataFrame) -> DataFrame:
    """One row per (entry, issue): empty_term, normalised, padded_category, overridden."""
    norm = normalized_entries(entries)
    latest = norm.groupBy("term").agg(F.max("ordinal").alias("last_ordinal"))
    flagged = norm.join(latest, "term")
    issues = F.array(
        F.when(F.col("term") == "", F.lit("empty_term")),
        F.when((F.col("term") != "") & (F.col("term") != F.col("word")), F.lit("normalised")),
        F.when(F.col("category") != F.col("raw_category"), F.lit("padded_category")),
        F.when(F.col("ordinal") < F.col("last_ordinal"), F.lit("overridden")),
    )
    return flagged.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue"),
        "word",
        F.col("raw_category").alias("category"),
    )


def annotate_tokens(elements: DataFrame, lexicon: DataFrame, dedupe: bool = True) -> DataFrame:
    """Label elements whose whole normalised token is a non-empty term.

    ``elements``: ``uid, pos, token, tag``. Output: one row per distinct
    ``(uid, pos, token, tag)`` with ``term`` and ``category`` (term and
    category follow from the token, so a plain ``distinct`` merges repeats).
    Only matching elements are shuffled. ``dedupe=False`` keeps repeats, as
    a stream that appends must.
    """
    keyed = elements.withColumn("term", normalize_term(F.col("token"))).where(F.col("term") != "")
    matches = keyed.join(matchable(lexicon), "term").select("uid", "pos", "token", "tag", "term", "category")
    return matches.distinct() if dedupe else matches


def candidate_spans(df: DataFrame, tokens_col: str, max_tokens: int = DEFAULT_MAX_TOKENS,
                    keep: tuple[str, ...] = ("uid",)) -> DataFrame:
    """Every span of 1 to ``max_tokens`` adjacent tokens whose first and last
    tokens keep a character when normalised, as rows ``keep..., pos, n_tokens, text``.

    Each token becomes a row with the tokens that follow it, and its spans are
    joined from those, so a row's array is never copied once per token.
    """
    staged = df.select(*keep, F.transform(F.col(tokens_col), normalize_term).alias("_norm"))
    ahead = [F.slice("_norm", k + 1, F.greatest(F.size("_norm"), F.lit(0))).alias(f"t{k}") for k in range(max_tokens)]
    # The outer form keeps Spark from testing the array for rows first, which would normalise every token twice.
    rows = staged.select(*keep, F.posexplode_outer(F.arrays_zip(*ahead)).alias("pos", "_near")).where(F.col("_near.t0") != "")
    near = [F.col(f"_near.t{k}") for k in range(max_tokens)]
    spans = [
        F.when(near[n - 1] != "", F.struct(F.lit(n).alias("n_tokens"), F.concat_ws("", *near[:n]).alias("text")))
        for n in range(1, max_tokens + 1)
    ]
    return rows.select(*keep, "pos", F.explode(F.array(*spans)).alias("_span")).where(F.col("_span").isNotNull()).select(
        *keep, "pos", "_span.n_tokens", "_span.text"
    )


def longest_matches(candidates: DataFrame, lexicon: DataFrame, key: tuple[str, ...] = ("uid",)) -> DataFrame:
    """Join candidate spans to the lexicon and keep, per ``key + pos``, the
    longest match, then the smallest term in binary order."""
    terms = matchable(lexicon).withColumnRenamed("term", "text")
    hits = candidates.join(terms, "text")
    best = F.min_by(
        F.struct("n_tokens", F.col("text").alias("term"), "category"),
        F.struct((-F.col("n_tokens")).alias("neg_n"), F.col("text")),
    )
    return hits.groupBy(*key, "pos").agg(best.alias("m")).select(
        *key, "pos", F.col("m.n_tokens").alias("n_tokens"), F.col("m.term").alias("term"),
        F.col("m.category").alias("category"),
    )


def phrase_matches(tagged: DataFrame, lexicon: DataFrame, max_tokens: int = DEFAULT_MAX_TOKENS) -> DataFrame:
    """Lexicon terms spanning 1 to ``max_tokens`` adjacent tokens of each tag list.

    Output: one row per distinct ``(uid, pos)``: ``uid, pos, n_tokens, term,
    category``. Repeated rows of the tag table give the same matches and merge
    here, so the tag table itself is never deduplicated.
    """
    tokens = tagged.select("uid", F.transform("tags", lambda t: t["token"]).alias("tokens"))
    return longest_matches(candidate_spans(tokens, "tokens", max_tokens), lexicon)


def with_category_group(matches: DataFrame) -> DataFrame:
    """Add ``grp``: food, hazard, place, or null for other categories."""
    cat = F.col("category")
    grp = (
        F.when(cat.isin(*FOOD_CATEGORIES), F.lit("food"))
        .when(cat.isin(*HAZARD_CATEGORIES), F.lit("hazard"))
        .when(cat.isin(*PLACE_CATEGORIES), F.lit("place"))
    )
    return matches.withColumn("grp", grp)


# --- matching inside each row, for streams ------------------------------------


def lexicon_lookup(lexicon: DataFrame, max_terms: int = 500_000) -> Callable[[Column], Column]:
    """A function from a term column to its category, built from the matchable lexicon.

    The lexicon is counted first and refused above ``max_terms``, so the
    literal sets every task receives have a proven bound. Each category's
    terms become one ``isin`` set, which Spark evaluates as a hash set, so a
    lookup costs the same for ten terms or a million. The function's
    ``may_start`` tells whether some term can begin with a given token, by its
    first two characters.
    """
    terms = matchable(lexicon)
    n = terms.count()
    if n > max_terms:
        raise ValueError(f"lexicon has {n} terms, more than the {max_terms} allowed in a literal lookup")
    by_category: dict[str, list[str]] = {}
    for r in terms.collect():
        by_category.setdefault(r["category"], []).append(r["term"])

    def lookup(term: Column) -> Column:
        expr = F.lit(None).cast("string")
        for category in sorted(by_category, reverse=True):
            expr = F.when(term.isin(*by_category[category]), F.lit(category)).otherwise(expr)
        return expr

    heads = sorted({term[:size] for terms in by_category.values() for term in terms for size in (1, 2)})
    lookup.may_start = lambda token: F.substring(token, 1, 2).isin(heads)
    return lookup


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst may inline a column into every place that uses it; binding it
    as the argument of a one-element ``transform`` keeps one evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def with_row_matches(df: DataFrame, tokens_col: str, lookup: Callable[[Column], Column],
                     max_tokens: int = DEFAULT_MAX_TOKENS, out_col: str = "matches") -> DataFrame:
    """Add the longest lexicon match at each start of a row's tokens, computed in the row.

    ``out_col`` is ``array<struct<pos, n_tokens, term, category>>`` with the
    same matches as :func:`phrase_matches` for one list, without a join or
    shuffle, so it can run inside a stream before a stateful aggregation.
    ``lookup`` comes from :func:`lexicon_lookup`; only tokens that can begin a
    term are looked at with those after them.
    """

    def matches_of(norm: Column) -> Column:
        size = F.size(norm)

        def best_at(i):
            lengths = F.sequence(F.least(F.lit(max_tokens), size - i), F.lit(1), F.lit(-1))
            cands = F.filter(
                F.transform(
                    lengths,
                    lambda n: F.struct(
                        i.cast("int").alias("pos"),
                        n.cast("int").alias("n_tokens"),
                        F.array_join(F.slice(norm, i + 1, n), "").alias("term"),
                        (F.element_at(norm, i + n) != "").alias("ends_ok"),
                    ),
                ),
                lambda c: c["ends_ok"],
            )
            labelled = F.transform(
                cands,
                lambda c: F.struct(c["pos"].alias("pos"), c["n_tokens"].alias("n_tokens"), c["term"].alias("term"),
                                   lookup(c["term"]).alias("category")),
            )
            return F.try_element_at(F.filter(labelled, lambda c: c["category"].isNotNull()), F.lit(1))

        starts = F.filter(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0))),
                          lambda i: (i < size) & lookup.may_start(F.get(norm, i)))
        return F.filter(F.transform(starts, best_at), lambda m: m.isNotNull())

    norm = F.transform(F.col(tokens_col), normalize_term)
    return df.withColumn(out_col, _bind(norm, matches_of))
