"""Decontamination against a brute-force comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re

from earnedflow.llm.decontamination import contamination, uncontaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9)) if w else []:
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    rows = []
    for doc, text in docs:
        w, hit, of = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    of |= ids
        rows.append((doc, len(w), len(hit), len(of), hashlib.sha256(",".join(sorted(of)).encode()).hexdigest(), bool(hit)))
    return sorted(rows, key=repr)


def check(spark, docs, items):
    d = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, words int, item_id string")
    b = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, found int")
    rows = expected(docs, items)
    assert sorted((tuple(r) for r in contamination(d, b).collect()), key=repr) == rows
    assert sorted(map(repr, (r.doc_id for r in uncontaminated(d, b).collect()))) == sorted(repr(r[0]) for r in rows if not r[5])


def test_matches_brute_force(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["Aa", "bb", "Éc", "éc", "d1", "e-f"]) + draw.choice(["", "x", ",", "."]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([10, 11, 12, 30, 31, 9, 4, 40])] + [(99, None), (98, " . "), (3, text(20))]
    docs = [(i, text(12) + " " + (items[i % 8][1] or "")[draw.randrange(9):] + " " + text(draw.randrange(30))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, items[0][1]), (103, " ".join([items[3][1]] * 3)), (104, items[6][1].upper())]
    docs += [(None, items[0][1]), (None, "clean text"), (None, None), (7, "clean text of another row"), (7, items[3][1])] * 2
    docs += [(105, "q " * 300_000 + items[3][1])]
    check(spark, docs, items)


def test_long_items_only_and_empty_tables(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = [(1, "start " + passage + " end"), (2, passage[4:40]), (3, "w1 w2 w3"), (4, passage.replace("w12", "other"))]
    check(spark, docs, [(7, passage), (8, passage), (9, "q " * 12)])
    check(spark, docs, [])
    check(spark, [], [(7, passage)])
