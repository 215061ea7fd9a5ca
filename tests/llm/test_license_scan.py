"""Licence notices against a search that compares every run of words with every wording."""

from __future__ import annotations

import random

from kfoodtext.llm.license_notices import LICENSE_NOTICES
from kfoodtext.llm.license_scan import ScanSettings, TemplateIndex, bands_needed, scan_licenses


def test_bands_follow_from_the_least_similar_window():
    assert bands_needed([1], 1, ScanSettings()) == 10  # half of a window of two
    assert bands_needed([5, 8], 8, ScanSettings()) == 26


def test_notices_are_found_where_they_stand(spark):
    rnd = random.Random(5)
    filler = lambda n: " ".join(rnd.choices("lorem ipsum dolor sit amet under the license version free of".split(), k=n))
    wordings = [(name, text) for name, texts in LICENSE_NOTICES.items() for text in texts]
    rows, want = [], []
    for i in range(400):
        before, after = filler(rnd.randrange(60)), filler(rnd.randrange(60))
        name, text = wordings[i % len(wordings)]
        if i % 5 == 4:
            rows.append((i, f"{before} {after}"))
            continue
        start = len((before + " — ").encode())
        rows.append((i, f"{before} — {text.upper()}. {after}"))
        want.append((i, name, start, start + len(text)))
    odd = [(1000, None), (1001, ""), (1002, "MIT License"), (1003, "word " * 100_000 + "Released under the MIT License"),
           (1004, "Released under the MIT"), (1005, "License, released under the")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows + odd], "doc_id long, text string, license string")
    got = sorted(tuple(r)[:4] for r in scan_licenses(df).where("containment = 1").collect())
    assert got == sorted(want + [(1003, "MIT", 500_000, 500_030)])


def test_changed_wordings_are_found_down_to_the_limit(spark):
    words = LICENSE_NOTICES["GPL"][0].split()
    changed = list(words)
    changed[12] = "altered"
    far = [w if i % 4 else "altered" for i, w in enumerate(words)]
    df = spark.createDataFrame([(1, " ".join(changed)), (2, " ".join(far)), (2, " ".join(words)), (2, " ".join(words))], "doc_id long, text string")
    got = sorted((r.doc_id, r.license, round(r.containment, 2)) for r in scan_licenses(df).collect())
    size = len(TemplateIndex({"GPL": LICENSE_NOTICES["GPL"]}, ScanSettings()).shingles[0])
    assert got == [(1, "GPL", round(1 - 5 / size, 2)), (2, "GPL", 1.0), (2, "GPL", 1.0)]
    assert scan_licenses(df.limit(0)).collect() == []


def test_standard_headers_name_their_licence_and_version(spark):
    gnu = (
        "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by "
        "the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."
    )
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    headers = [
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                'documentation files (the "Software"), to deal in the Software without restriction, including without limitation'),
        ("GPL-2.0", gnu.format("program", ";", "General Public License", ";", "2")),
        ("GPL-3.0", gnu.format("program", ":", "General Public License", ",", "3")),
        ("LGPL-2.1", gnu.format("library", ";", "Lesser General Public License", ";", "2.1")),
        ("LGPL-3.0", gnu.format("library", ":", "Lesser General Public License", ",", "3")),
        ("AGPL-3.0", gnu.format("program", ":", "Affero General Public License", ",", "3")),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"),
        ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
        ("CC-BY-4.0", creative.format("")), ("CC-BY-SA-4.0", creative.format("-ShareAlike")),
        ("CC-BY-NC-4.0", creative.format("-NonCommercial")), ("CC-BY-ND-4.0", creative.format("-NoDerivatives")),
        ("CC-BY-NC-SA-4.0", creative.format("-NonCommercial-ShareAlike")),
    ]
    assert {name for name, _ in headers} == set(LICENSE_NOTICES) - {"GPL"}
    headers.append(("LGPL-3.0", gnu.format("program", ":", "Lesser General Public License", ",", "3")))
    df = spark.createDataFrame([(i, f"/* {text} */ int main") for i, (_, text) in enumerate(headers)], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in scan_licenses(df).collect()}
    unversioned = {(i, "GPL") for i, (name, _) in enumerate(headers) if name.startswith("GPL")}
    assert got == {(i, name) for i, (name, _) in enumerate(headers)} | unversioned


def test_random_texts_give_the_notices_of_a_full_search(spark):
    rnd = random.Random(11)
    notices = {name: [" ".join(f"{name}{i}" for i in range(size))] for name, size in (("a", 9), ("b", 14), ("c", 30))}
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rnd.randrange(5)):
            run = notices[rnd.choice("abc")][0].split()
            run = run[rnd.randrange(3):]
            if rnd.random() < 0.5:
                run[rnd.randrange(len(run))] = "other"
            words += run + ["between"] * rnd.randrange(4)
        texts.append(" ".join(words))
    whole, scattered = set(), set()  # in as many shingles as the wording has, or in up to twice as many
    for doc_id, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        for name, (wording,) in notices.items():
            own = wording.split()
            wanted = {tuple(own[i : i + 5]) for i in range(len(own) - 4)}
            for found, width in ((whole, len(wanted)), (scattered, 2 * len(wanted))):
                windows = (wanted.intersection(runs[i : i + width]) for i in range(len(runs)))
                if any(len(shared) >= 0.8 * len(wanted) for shared in windows):
                    found.add((doc_id, name))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in scan_licenses(df, notices).collect()}
    assert whole <= got <= scattered
    assert len(whole) > 100


def test_a_text_of_very_many_notices_reports_each(spark):
    rows = [(1, "Released under the MIT License. " * 20_000), (2, f"{LICENSE_NOTICES['GPL'][0]}. " * 5_000)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.license): r["count"] for r in found.groupBy("doc_id", "license").count().collect()} == {
        (1, "MIT"): 20_000, (2, "GPL"): 5_000
    }
