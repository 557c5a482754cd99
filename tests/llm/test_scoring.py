"""Models, rules, page text, mixing and licences on small rows that are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from carbonlens.llm.html_text import extract_main_text, main_text
from carbonlens.llm.language_id import identify_language, learn_languages
from carbonlens.llm.licenses import scan_licences
from carbonlens.llm.mixture import mix_sources
from carbonlens.llm.pseudo_likelihood import score_documents
from carbonlens.llm.quality_model import score_quality
from carbonlens.llm.quality_rules import GRID, apply_quality_rules, last_safe_step, most_likely_rate, propose_path
from tests.llm.test_duplicates import WORD, frame, invented


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "ri", "to"], "bb": ["schu", "ver", "ung"], "cc": ["é", "eau", "ça"]}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(20))
    known = spark.createDataFrame([(text(x), x) for x in sounds for _ in range(20)] + [(None, "aa"), ("ka", None)],
                                  "text string, lang string")
    rows = [(i, text(x)) for i, x in enumerate(sounds)] + [(3, None), (4, ""), (5, "123 !?"), (6, "карта")]
    model = learn_languages(known)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(frame(spark, rows), model).collect()}
    assert [got[i][0] for i in range(3)] == list(sounds)
    assert all(got[i] == ("und", 0.0) for i in (3, 4, 5)) and got[6][0] in sounds
    nothing = learn_languages(known.limit(0))
    assert {r.lang_pred for r in identify_language(frame(spark, rows), nothing).collect()} == {"und"}
    signs = spark.createDataFrame([(1, "½ ² ③ 12"), (2, "½ å")], "doc_id bigint, text string")
    assert [r.lang_pred == "und" for r in identify_language(signs, model).orderBy("doc_id").collect()] == [True, False]


def test_quality_model_separates_held_out_documents(spark):
    rng = random.Random(2)
    text = lambda good: re.sub(" ", " " if good else " ### ", invented(rng, 60))
    rows = [(i, text(i % 2)) for i in range(400)] + [(400, None), (401, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(1, 1), (900, 0), (2, None)], "doc_id bigint, label int")
    got = {r.doc_id: r.score for r in score_quality(frame(spark, rows), labels).collect()}
    assert len(got) == 402 and all(0 <= x <= 1 for x in got.values())
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) >= 97


def test_measures_equal_brute_force_and_rules_respect_their_risk(spark):
    rng = random.Random(3)
    texts = [invented(rng, 70) + ("" if i % 4 else " #" * 30 + " x") for i in range(1600)]
    texts += [None, "", "a b c a b c\n\na b\na b\n \n \nÅ* é", "\n" * 5 + "x" * 100_000, "same " * 80]
    rows = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)] + [(None, "x", None, 1)],
                                 "doc_id bigint, text string, lang string, n_words int")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1600)], "doc_id bigint, label int")
    got = {r.doc_id: r for r in apply_quality_rules(rows, labels).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, seen, repeated = WORD.findall(text), set(), set()
        three = Counter(zip(words, words[1:], words[2:]))
        for k in range(len(words) - 2):
            repeated |= {k, k + 1, k + 2} if three[tuple(words[k:k + 3])] > 1 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        again = sum(x in seen or bool(seen.add(x)) for x in lines)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
        assert tuple(got[i][1:6]) == want, i
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert all(got[i].kept == bool(i % 4) for i in range(1600))
    assert most_likely_rate(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, rel=1e-6)


def test_all_rules_together_stay_within_the_risk():
    rng = np.random.default_rng(3)
    draw = lambda n, mean: np.minimum(rng.geometric(1 / mean, (n, 4)) - 1, GRID - 1)
    by_cell = lambda cells: np.stack([np.bincount(column, minlength=GRID) for column in cells.T])
    first = lambda path, cells: np.min([path[rule, cells[:, rule]] for rule in range(4)], axis=0)
    everyone, broken, active = draw(100_000, 6), 0, set()
    for _ in range(200):
        path = propose_path(by_cell(draw(500, 6)), by_cell(draw(500, 25)))
        held_out = [np.bincount(first(path, draw(500, mean)), minlength=4 * GRID + 1) for mean in (6, 25)]
        step = last_safe_step(*held_out, risk=0.03, error=0.05)
        broken += (first(path, everyone) <= step).mean() > 0.03
        active.add(int((path <= step).any(axis=1).sum()))
    assert broken <= 16 and max(active) == 4


def test_page_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
      <nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>The &amp; title</h1><p>First   <b>bold</b>&nbsp;words of the article, long enough to read.
      <script>var a = "</p>";</script><p>Yes.</p><form><input>Send</form><aside>Side</aside>
      <p>Second paragraph of the article with <a href=y>a link</a> in it.</p></article>
      <section id="comments"><p>A reader says something long about the article here.</p></section>
      <footer>&copy; Site</footer></body></html>"""
    want = ("The & title\nFirst bold words of the article, long enough to read.\nYes.\n"
            "Second paragraph of the article with a link in it.")
    rows = spark.createDataFrame([(1, "u", page, 5), (2, None, None, 5), (3, "v", "", 5), (4, "w", "<p>only</p>" * 2, 5)],
                                 "page_id bigint, url string, html string, n_chars int")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows).collect()}
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("only\nonly", 9)}
    plain = page.replace("article>", "div>")
    assert main_text(plain) == want


def test_marks_on_wrappers_do_not_hide_the_article():
    story = "<p>" + "The river rose over its banks in the night. " * 4 + "</p>"
    for mark in ("content-sidebar-wrap", "has-sidebar", "no-sidebar"):
        for tag in ("main", "article", "section"):
            text = main_text(f"""<body><nav>Home</nav><div class="{mark}"><{tag}><h1>Flood</h1>{story * 3}</{tag}>
                <div class="sidebar"><p>Most read today</p></div></div><footer>Imprint</footer></body>""")
            assert text.startswith("Flood\nThe river") and "Most read" not in text
    advert = f'<div class="ad">{story}</div><article><h1>Flood</h1><p>Short.</p></article>'
    assert main_text(advert) == "Flood\nShort."


def test_paragraphs_of_the_article_stay_whatever_their_class():
    story = "<p>" + "The river rose over its banks in the night. " * 4 + "</p>"
    page = f"""<body><article><h1>Flood</h1>{story}<p class="notice-board">Seen on the board.</p>
        <p class="related-work">Others wrote of it.</p><section class="related-work"><p>More of it.</p></section>
        <div class="related-posts"><p>Read this next</p></div><div class="ad">Buy boats</div>{story}</article></body>"""
    for text in (main_text(page), main_text(page.replace("article>", "main>"))):
        lines = text.split("\n")
        assert lines[2:5] == ["Seen on the board.", "Others wrote of it.", "More of it."] and len(lines) == 6


def test_deeply_nested_pages_take_linear_time():
    deep = 50_000
    began = time.process_time()
    text = main_text("<div class='x'>a word or two" * deep + "</span></div>" * deep)
    assert text.count("a word or two") == deep
    assert time.process_time() - began < 5


def test_mix_takes_each_source_to_its_target(spark):
    rng = random.Random(4)
    rows = [(i, invented(rng, rng.randrange(1, 50)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(600, None, "d"), (601, "", "a"), (5, rows[5][1], rows[5][2]), (None, "w " * 9, "b")]
    documents = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, source string, taken int")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, target, left = dict(zip(order, (3, 1, 2) * 2)), {}, 1.5 * sum(sizes.values())
    free = set(order)
    while over := {s for s in free if left * weights[s] / sum(weights[x] for x in free) >= 2 * sizes[s]}:
        target |= {s: 2.0 * sizes[s] for s in over}
        free -= over
        left -= sum(target[s] for s in over)
        if not free:
            break
    target |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    first, second = (mix_sources(documents).collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, second)) and len(first) == len(rows)
    for source in order:
        mine = [r for r in first if r.source == source]
        assert mine[0].target == pytest.approx(target[source]) and mine[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in mine) - target[source]) <= 1
    assert all(0 <= r.taken <= 2 * r.size for r in first)
    assert mix_sources(documents.limit(0)).count() == 0


def test_predictable_text_scores_higher(spark):
    rng = random.Random(5)
    pattern = lambda n: " ".join(["red blue green gold"] * n)
    rows = [(i, pattern(50)) for i in range(60)] + [(100, " ".join(rng.choices("red blue green gold".split(), k=200)))]
    rows += [(101, None), (102, " "), (103, "word")]
    got = {r.doc_id: r for r in score_documents(frame(spark, rows), every=2).collect()}
    assert got[0].n_tokens == 200 and got[0].score > got[100].score
    assert got[101].score is None and got[102].n_tokens == 0 and got[103].score < 0


def test_language_model_learns_tokens_at_every_place(spark):
    cycle = "one two three four five six seven eight"  # each word always stands at the same place modulo 8
    rows = frame(spark, [(i, " ".join([cycle] * 200)) for i in range(200)])
    got = score_documents(rows, rate=0.5).collect()
    assert len(got) == 200 and all(r.score > -0.5 for r in got), got[0]


def test_licences_are_stated_or_inherited(spark):
    files = [("a/LICENSE", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
              " and associated documentation files, to deal in the Software without restriction"),
             ("a/x/one.txt", "Some text."), ("a/x/two.txt", "Text.\nLicensed under the Apache License, Version 2.0."),
             ("a/x/y/COPYING", "Licensed under CC BY-NC 4.0."), ("a/x/y/z/three.txt", None), ("b/four.txt", "license"), (None, "t")]
    rows = spark.createDataFrame([(*f, "own") for f in files], "path string, text string, license string")
    got = {r.path: (r.license, r.origin) for r in scan_licences(rows).collect()}
    assert got == {"a/LICENSE": ("MIT", "file"), "a/x/one.txt": ("MIT", "directory"), "a/x/two.txt": ("Apache-2.0", "file"),
                   "a/x/y/COPYING": ("CC-BY-NC-4.0", "file"), "a/x/y/z/three.txt": ("CC-BY-NC-4.0", "directory"),
                   "b/four.txt": (None, None), None: (None, None)}
