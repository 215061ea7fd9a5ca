"""Learning from the analyser's tag table: tagger agreement, a lookup tagger,
and category suggestions for unlisted nouns.

Everything is joins and aggregations: the models are tables (token -> tag,
category -> context profile) that grow with the vocabulary, so they are
joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kfoodtext.functions.keys import hashed_sample_predicate
from kfoodtext.functions.tagging import HANGUL, LATIN, TAG_LIST, rule_tag, rule_tokens
from kfoodtext.functions.text import normalize_term
from kfoodtext.operators.corpus import CONTENT_NOUN_TAGS, most_frequent_tag_per_token
from kfoodtext.operators.lexicon import matchable
from kfoodtext.sources.tagged import tag_elements


# --- agreement between two taggers -------------------------------------------------


def _token_tag_counts(tagged: DataFrame, side: str) -> DataFrame:
    """Per (uid, token, tag): how many elements carry it, for one tagger."""
    return (
        tag_elements(tagged)
        .groupBy("uid", "token", "tag")
        .agg(F.count(F.lit(1)).alias(f"n_{side}"))
    )


def compare_taggers(rule_tagged: DataFrame, analyser_tagged: DataFrame) -> DataFrame:
    """Agreement of two taggers over the uids both have tagged.

    Tokens are matched as bags of (token, tag) per uid, since the two
    tokenisations differ: an element agrees when the other tagger gives the
    same token the same tag somewhere in the same uid, counted up to the
    smaller multiplicity. Output rows, one per article and one per tag:
    ``level`` ('article' or 'tag'), ``key`` (uid or tag), ``n_rule``,
    ``n_analyser``, ``n_agree``, ``precision`` (n_agree / n_rule) and
    ``recall`` (n_agree / n_analyser).
    """
    common = rule_tagged.select("uid").distinct().join(analyser_tagged.select("uid").distinct(), "uid")
    a = _token_tag_counts(rule_tagged.join(common, "uid", "left_semi"), "rule")
    b = _token_tag_counts(analyser_tagged.join(common, "uid", "left_semi").distinct(), "analyser")
    both = a.join(b, ["uid", "token", "tag"], "full").select(
        "uid", "tag",
        F.coalesce("n_rule", F.lit(0)).alias("n_rule"),
        F.coalesce("n_analyser", F.lit(0)).alias("n_analyser"),
        F.least(F.coalesce("n_rule", F.lit(0)), F.coalesce("n_analyser", F.lit(0))).alias("n_agree"),
    )

    def summarise(level: str, key: str) -> DataFrame:
        g = both.groupBy(F.col(key).alias("key")).agg(
            F.sum("n_rule").cast("bigint").alias("n_rule"),
            F.sum("n_analyser").cast("bigint").alias("n_analyser"),
            F.sum("n_agree").cast("bigint").alias("n_agree"),
        )
        return g.select(
            F.lit(level).alias("level"), "key", "n_rule", "n_analyser", "n_agree",
            (F.col("n_agree") / F.nullif(F.col("n_rule"), F.lit(0))).alias("precision"),
            (F.col("n_agree") / F.nullif(F.col("n_analyser"), F.lit(0))).alias("recall"),
        )

    return summarise("article", "uid").unionByName(summarise("tag", "tag"))


# --- a lookup tagger learned from the tag table ---------------------------------


def train_lookup_tagger(lists: DataFrame) -> DataFrame:
    """The model: each token's most frequent analyser tag, ``token, tag, n_token``."""
    return most_frequent_tag_per_token(lists).select("token", "tag", "n_token")


def whole_token_tag(token: Column) -> Column:
    """The rule tag of a token that the analyser cut; SY when it mixes kinds of characters."""
    return F.when(token.rlike(f"(?s)^(?:[{HANGUL}]+|[{LATIN}]+|[0-9]+|.)\\z"), rule_tag(token)).otherwise(F.lit("SY"))


def apply_lookup_tagger(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Tag rows holding a ``token`` column: the learned tag for known tokens,
    the built-in rule tag otherwise. Adds ``tag`` and ``known``; other columns kept."""
    learned = model.select("token", F.col("tag").alias("learned"))
    return tokens.join(learned, "token", "left").select(
        *[F.col(c) for c in tokens.columns],
        F.coalesce(F.col("learned"), whole_token_tag(F.col("token"))).alias("tag"),
        F.col("learned").isNotNull().alias("known"),
    )


def tag_texts_with_model(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Tag ``uid, content`` rows with the lookup model: ``uid, tags`` per distinct (uid, content).

    Bodies are tokenised by the built-in rules. Their tokens are joined to the
    model and put back in order under a 128-bit hash of uid and body, so bodies
    themselves are never shuffled, and the uid goes with the first token only.
    A null body and an empty one are two bodies; both get an empty list.
    """
    body = F.coalesce(F.concat(F.lit("text:"), F.col("content")), F.lit("null"))
    row = F.unhex(F.substring(F.sha2(F.to_json(F.struct("uid", body.alias("body"))), 256), 1, 32))
    # The hash is taken before the tokens are listed, so once for each text and not for each token.
    hashed = texts.select("uid", "content", row.alias("row"))
    keyed = hashed.select("uid", "row", F.posexplode_outer(rule_tokens(F.col("content"))).alias("pos", "token")).select(
        F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("uid")).alias("uid"), "row", "pos", "token"
    )
    element = F.when(F.col("pos").isNotNull(), F.struct("pos", "token", "tag"))
    lists = apply_lookup_tagger(keyed, model).groupBy("row").agg(
        F.max("uid").alias("uid"), F.array_sort(F.collect_set(element)).alias("found")
    )
    tags = F.transform("found", lambda e: F.struct(e["token"].alias("token"), e["tag"].alias("tag")))
    return lists.select("uid", tags.cast(TAG_LIST).alias("tags"))


def held_out_accuracy(lists: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Train on the uids outside a repeatable sample, tag the sample's analyser
    tokens, and report ``n_tokens, n_correct, accuracy, known_share``.

    ``lists`` holds each tag list once. Elements without a token or tag are
    left out. The shares are null when nothing was tested.
    """
    is_test = hashed_sample_predicate(F.col("uid"), test_share)
    complete = lists.select("uid", F.filter("tags", lambda t: t["token"].isNotNull() & t["tag"].isNotNull()).alias("tags"))
    test = tag_elements(complete.where(is_test)).select("token", F.col("tag").alias("true_tag"))
    scored = apply_lookup_tagger(test, train_lookup_tagger(complete.where(~is_test)))
    n, correct, known = F.count(F.lit(1)), F.count_if(F.col("tag") == F.col("true_tag")), F.count_if("known")
    return scored.agg(
        n.alias("n_tokens"), correct.alias("n_correct"), F.try_divide(correct, n).alias("accuracy"), F.try_divide(known, n).alias("known_share")
    )


# --- category suggestions for unlisted nouns ---------------------------------------


def noun_contexts(lists: DataFrame, window: int = 2) -> DataFrame:
    """``uid, word, context`` for each noun element and each token within
    ``window`` positions of it in the same list (normalised, non-empty)."""
    words = lists.select("uid", "tags", F.transform("tags", lambda t: normalize_term(t["token"])).alias("words"))

    def with_context(tag, i):
        before = F.slice("words", F.greatest(i - window + 1, F.lit(1)), F.least(i, F.lit(window)))
        after = F.slice("words", i + 2, F.lit(window))
        return F.struct(tag["tag"].alias("tag"), F.get("words", i).alias("word"), F.concat(before, after).alias("near"))

    nouns = words.select("uid", F.explode(F.transform("tags", with_context)).alias("e")).where(
        F.col("e.tag").isin(*CONTENT_NOUN_TAGS) & (F.col("e.word") != "")
    )
    return nouns.select("uid", "e.word", F.explode("e.near").alias("context")).where(F.col("context") != "")


def suggest_categories(lists: DataFrame, lexicon: DataFrame, min_uids: int = 3, window: int = 2) -> DataFrame:
    """Suggest a category for frequent nouns that are not lexicon terms.

    Known terms' contexts build one profile per category (context word ->
    count); each unlisted noun in at least ``min_uids`` uids is scored by the
    cosine similarity of its context counts with every profile. Output: one
    row per suggested word: ``word, category, score, runner_up, n_uids``.
    """
    terms = matchable(lexicon)
    contexts = noun_contexts(lists, window)
    known = contexts.join(terms.withColumnRenamed("term", "word"), "word")
    profile = known.groupBy("category", "context").agg(F.count(F.lit(1)).cast("double").alias("pc"))
    profile_norm = profile.groupBy("category").agg(F.sqrt(F.sum(F.col("pc") * F.col("pc"))).alias("pn"))
    unknown = contexts.join(terms.select(F.col("term").alias("word")), "word", "left_anti")
    frequent = unknown.groupBy("word").agg(F.count_distinct("uid").alias("n_uids")).where(F.col("n_uids") >= min_uids)
    vec = unknown.join(frequent.select("word"), "word").groupBy("word", "context").agg(
        F.count(F.lit(1)).cast("double").alias("wc")
    )
    vec_norm = vec.groupBy("word").agg(F.sqrt(F.sum(F.col("wc") * F.col("wc"))).alias("wn"))
    dots = vec.join(profile, "context").groupBy("word", "category").agg(F.sum(F.col("wc") * F.col("pc")).alias("dot"))
    scored = dots.join(vec_norm, "word").join(profile_norm, "category").select(
        "word", "category", (F.col("dot") / (F.col("wn") * F.col("pn"))).alias("score")
    )
    w = Window.partitionBy("word").orderBy(F.col("score").desc(), F.col("category"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2)
    best = ranked.groupBy("word").agg(
        F.min_by(F.struct("category", "score"), F.col("rank")).alias("best"),
        F.max_by(F.when(F.col("rank") == 2, F.col("category")), F.col("rank")).alias("runner_up"),
    )
    return best.join(frequent, "word").select(
        "word", F.col("best.category").alias("category"), F.col("best.score").alias("score"), "runner_up", "n_uids"
    )
