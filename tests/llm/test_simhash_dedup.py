"""SimHash groups against a brute-force search over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from kfoodtext.llm.simhash_dedup import BKTree, near_duplicates


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    prints = {i: slow_fingerprint(t) for i, t in rows}
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if label[j] < label[i] and (prints[i] ^ prints[j]).bit_count() <= 2:
                    label[i], changed = label[j], True
    return sorted((i, f"{prints[i]:016x}", label[i]) for i in prints)


def test_matches_brute_force(spark):
    rnd = random.Random(11)
    base = [rnd.choice("alpha Beta gamma délta eps ilon zeta".split(" ")) + str(rnd.randrange(40)) for _ in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "É a b c")]
    for i in range(7, 150):
        words = list(base)
        for _ in range(rnd.choice([0, 1, 1, 2, 5, 40])):
            words[rnd.randrange(len(words))] = f"w{rnd.randrange(1000)}"
        rows.append((i, rnd.choice([" ", "\n"]).join(words)))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = sorted(map(tuple, near_duplicates(df).drop("text_hash").collect()))
    want = slow_groups(rows)
    assert got == want
    assert len({r[2] for r in want}) < len(want) - 20  # the made-up texts do form groups


def test_repeated_rows_and_an_empty_table(spark):
    df = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(df).collect()] == [2, 2, 2]
    assert near_duplicates(df.limit(0)).collect() == []


def test_tree_finds_exactly_what_is_within_the_radius():
    rnd = random.Random(2)
    values = list({rnd.getrandbits(12) for _ in range(500)})
    tree = BKTree()
    for i, v in enumerate(values):
        tree.add(v, i)
    for v in values[:50]:
        assert sorted(tree.within(v, 2)) == [i for i, w in enumerate(values) if (v ^ w).bit_count() <= 2]
