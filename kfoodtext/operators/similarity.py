"""Near-duplicate article bodies by shingle overlap, with MinHash and LSH.

Bodies are compared as sets of distinct ``k``-character shingles (after each
run of white space becomes one space). The pipeline stays linear in the text:

1. identical bodies share a SHA-256 key, and one copy of each is kept, which
   shuffles the bodies once;
2. each body key gets ``bands * rows`` MinHash values, computed with
   Spark's built-in ``xxhash64`` over exploded shingle hashes and reduced per
   body within each partition before the shuffle;
3. bodies that agree on all values of some band become candidate pairs
   (locality-sensitive hashing: pairs at Jaccard 0.9 collide in some band
   with probability above 1 - 1e-6 for the defaults);
4. every candidate's Jaccard similarity is then computed exactly from its
   sets of 64-bit shingle hashes, so no pair is reported on an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kfoodtext.functions.text import UNICODE_SPACE_CLASS
from kfoodtext.session import work_root


def shingle_hash_set(body: F.Column, k: int) -> F.Column:
    """The distinct 64-bit hashes of a text's overlapping ``k``-character windows.

    A look-ahead captures the k characters at each position and the match
    then consumes one whole character, so every window comes out in one
    linear pass; indexing code points one window at a time would rescan the
    text from its start for every window.
    """
    windows = F.regexp_extract_all(body, F.lit(f"(?s)(?=(.{{{k}}}))."), 1)
    return F.array_distinct(F.transform(windows, lambda w: F.xxhash64(w)))


def distinct_bodies(articles: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Return ``(uid_bodies, bodies)``.

    ``uid_bodies``: distinct ``uid, body_hash`` over non-empty uids with at
    least one shingle. ``bodies``: ``body_hash, body``, each body once.
    """
    body = F.regexp_replace(F.col("content"), f"{UNICODE_SPACE_CLASS}+", " ")
    rows = articles.where((F.col("uid") != "") & F.col("content").isNotNull()).select("uid", body.alias("body"))
    rows = rows.where(F.length("body") >= k).select("uid", "body", F.sha2("body", 256).alias("body_hash"))
    return rows.select("uid", "body_hash").distinct(), rows.select("body_hash", "body").dropDuplicates(["body_hash"])


def minhash_signatures(shingles: DataFrame, n_hashes: int) -> DataFrame:
    """``body_hash, sig`` with ``sig[j] = min over shingles of xxhash64(h, j)``.

    Shingle rows of one body come from one input row, so the partial
    aggregation leaves one row per body and partition before the shuffle.
    """
    mins = [F.min(F.xxhash64(F.col("h"), F.lit(j))).alias(f"m{j}") for j in range(n_hashes)]
    return shingles.groupBy("body_hash").agg(*mins).select(
        "body_hash", F.array(*[F.col(f"m{j}") for j in range(n_hashes)]).alias("sig")
    )


def candidate_pairs(signatures: DataFrame, bands: int, rows: int) -> DataFrame:
    """Distinct ``a, b`` (body hashes, a < b) sharing all ``rows`` values of some band."""
    keyed = signatures.select(
        "body_hash",
        F.posexplode(F.array(*[F.xxhash64(F.slice("sig", j * rows + 1, rows)) for j in range(bands)])).alias("band", "key"),
    )
    left = keyed.select(F.col("body_hash").alias("a"), "band", "key")
    right = keyed.select(F.col("body_hash").alias("b"), "band", "key")
    return left.join(right, ["band", "key"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def exact_jaccard(pairs: DataFrame, bodies: DataFrame, k: int = 5) -> DataFrame:
    """``a, b, similarity`` for each candidate, from the two bodies' shingle hash sets.

    Only bodies that appear in some candidate pair are shingled again, each
    inside its own row.
    """
    involved = pairs.select(F.col("a").alias("body_hash")).union(pairs.select(F.col("b").alias("body_hash"))).distinct()
    candidates = bodies.join(involved, "body_hash", "left_semi")
    sets = candidates.select("body_hash", shingle_hash_set(F.col("body"), k).alias("hs"))
    a = sets.select(F.col("body_hash").alias("a"), F.col("hs").alias("ha"))
    b = sets.select(F.col("body_hash").alias("b"), F.col("hs").alias("hb"))
    joined = pairs.join(a, "a").join(b, "b")
    inter = F.size(F.array_intersect("ha", "hb"))
    union = F.size("ha") + F.size("hb") - inter
    return joined.select("a", "b", (inter / union).alias("similarity"))


def near_duplicate_pairs(articles: DataFrame, threshold: float = 0.8, k: int = 5,
                         bands: int = 16, rows: int = 5) -> DataFrame:
    """Pairs of distinct non-empty uids ``uid_a < uid_b`` whose most similar
    bodies have Jaccard similarity at least ``threshold``.

    Output: ``uid_a, uid_b, similarity`` (exact, the largest over their bodies).
    Uids sharing an identical body have similarity 1.
    """
    uid_bodies, bodies = distinct_bodies(articles, k)
    spark = articles.sparkSession
    work_root(spark)  # makes sure a checkpoint folder is set
    # Shingling costs far more than its input's bytes suggest, so Spark must not merge the bodies into few tasks.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shingles = bodies.repartition(tasks).select("body_hash", F.explode(shingle_hash_set(F.col("body"), k)).alias("h"))
    sigs = minhash_signatures(shingles, bands * rows).checkpoint()
    pairs = candidate_pairs(sigs, bands, rows).checkpoint()
    similar = exact_jaccard(pairs, bodies, k).where(F.col("similarity") >= threshold)
    ua = uid_bodies.select(F.col("uid").alias("u1"), F.col("body_hash").alias("a"))
    ub = uid_bodies.select(F.col("uid").alias("u2"), F.col("body_hash").alias("b"))
    across = similar.join(ua, "a").join(ub, "b").select("u1", "u2", "similarity")
    same_body = ua.join(ub, F.col("a") == F.col("b")).where(F.col("u1") < F.col("u2")).select(
        "u1", "u2", F.lit(1.0).alias("similarity")
    )
    both = across.unionByName(same_body).where(F.col("u1") != F.col("u2"))
    ordered = both.select(
        F.least("u1", "u2").alias("uid_a"), F.greatest("u1", "u2").alias("uid_b"), "similarity"
    )
    return ordered.groupBy("uid_a", "uid_b").agg(F.max("similarity").cast("double").alias("similarity"))
