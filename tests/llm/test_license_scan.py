"""License notices planted in noise, whole, altered and cut short."""

from __future__ import annotations

import random

from formlake.llm.license_scan import NOTICES, find_licenses


def test_planted_notices_are_found(spark):
    rng = random.Random(10)
    rows = []
    for k in range(200):
        name = rng.choice(sorted(NOTICES))
        notice = rng.choice(NOTICES[name])
        words = notice.upper().split() if k % 3 == 0 else notice.split()
        if k % 2 and len(words) > 12:  # one word changed, one added
            words[rng.randrange(1, 5)] = "é"
            words.insert(9, "really")
        before = " ".join(rng.choice(["the", "license", "under", "ümit", "of"]) for _ in range(rng.randrange(50)))
        rows.append((k, f"{before}\n{' '.join(words)}.\n{before}", name, len(before) + 1, len(before) + 1 + len(" ".join(words))))
    got = find_licenses(spark.createDataFrame(rows, "doc_id int, text string, name string, a int, b int")).collect()
    for r in got:
        assert [x.license for x in r.licenses] == [r.name], r
        found = r.licenses[0]
        assert found.coverage >= 0.8 and abs(found.start - r.a) <= 40 and abs(found.end - r.b) <= 3
        assert r.text[found.start:found.end].strip()


def test_versions_and_short_notices_are_told_apart(spark):
    def gnu(name, version):
        return (f"# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {name} as published by\n"
                f"# the Free Software Foundation; either version {version} of the License, or\n# (at your option) any later version.\n")

    rows = [
        ("GPL-2.0", gnu("General Public License", 2)), ("GPL-3.0", gnu("General Public License", 3)),
        ("LGPL-2.1", gnu("Lesser General Public License", "2.1")), ("LGPL-3.0", gnu("Lesser General Public License", 3)),
        ("AGPL-3.0", gnu("Affero General Public License", 3)), ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nCopyright"),
        ("MIT", "Licensed under the MIT license."), ("MIT", "Released under an MIT License"), ("ISC", "Licensed under the ISC license"),
        ("BSD-3-Clause", "distributed under the BSD 3-clause license"), ("BSD", "Released under a BSD license"),
        (None, "Released under the license"), (None, "Released under the Foo license"), (None, "a " * 1_000_000),
    ]
    got = find_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [[x.license for x in r.licenses] for r in got] == [[r.name] if r.name else [] for r in got]


def test_own_templates_and_odd_rows(spark):
    docs = spark.createDataFrame([(None, 1), ("", 1), ("no license in this text", 1), ("x a b c d e f. A B C d, E f", 1), ("a b c q q q", 1)], "text string, licenses int")
    own = spark.createDataFrame([("L", "a b c d e f"), (None, "x"), ("N", None), ("S", "no")], "license string, text string")
    got = [[(x.license, x.coverage, x.start, x.end) for x in r.licenses] for r in find_licenses(docs, own).collect()]
    assert got == [[], [], [], [("L", 1.0, 2, 13), ("L", 1.0, 15, 27)], []]
    assert [r.licenses for r in find_licenses(docs, own.limit(0)).collect()] == [[]] * 5
    assert find_licenses(docs.limit(0)).count() == 0
