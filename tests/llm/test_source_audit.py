"""The audit of sources against a plain count of all terms; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from carbonlens.llm import source_audit
from carbonlens.llm.source_audit import audit_sources, shares

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def audited(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    out = set()
    for lang in spread:
        kept = [t for t, n in spread[lang].items() if n >= least]
        share = lambda own: [1 + 10**9 * (own[t] + 1) // (sum(own[t] for t in kept) + len(kept)) for t in kept]
        sources = {s: counts[g, s] for g, s in counts if g == lang}
        whole = share(sum(sources.values(), Counter()))
        for name, own in sources.items():
            p = share(own)
            pairs = sorted((-sum((a - b) ** 2 // b for a, b in zip(p, share(c))), s.encode()) for s, c in sources.items() if s != name)
            terms = sorted((-((a - b) ** 2 // b), t.encode()) for t, a, b in zip(kept, p, whole) if own[t] and a > b)[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, name, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_audit_equals_a_plain_count(spark, monkeypatch):
    rng = random.Random(7)
    words = ["Åsa", "åsa", "the", "The,", "(the)", "x1y2x", "a-b", "über alles", "日本語", "!!", "rare" + "z" * 50] + [f"w{c}{d}" for c in "abcde" for d in "fghij"]
    rows = [(rng.choice([" ", "\t", "\n\n"]).join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 40))),
             rng.choice(["sv", "de", None]), rng.choice(["a", "b", "ö", "Z", None])) for _ in range(150)]
    rows += [(None, "sv", "silent"), ("only once", "fi", "a"), ("", "fi", "b"), ("the " * 5_000, "sv", "a")] + rows[:3]
    texts = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, term int, counts string").repartition(7)
    for least, top in ((3, 5), (1, 200), (5, 3)):
        got = [tuple(r) for r in audit_sources(texts, least, top).collect()]
        assert set(got) == audited(rows, least, top) and len(got) == len(set(got))
    assert audit_sources(texts.limit(0)).count() == 0


def test_chunks_cut_in_several_rounds_give_the_same_terms():
    import pyarrow as pa
    batch = pa.record_batch({"text": ["a b, B", "b; c a", "A"], "lang": [""] * 3, "source": ["s", "t", "s"], "document": [7, 8, 9]})
    [chunks] = source_audit._chunks([batch], [""], ["s", "t"], 2)
    whole = source_audit._cut([chunks], 1, 2).to_pylist()
    by_term = {r["term"]: r for r in whole}
    assert (by_term["b"]["sources"], by_term["b"]["counts"], by_term["b"]["documents"]) == ([0, 1], [2, 1], [-1, -2])
    assert by_term["c"]["documents"] == [8] and set(by_term["a"]["documents"]) == {-1, -2}


def test_shares_are_exact_for_large_counts():
    counts, total = [0, 5, 10**13, 9 * 10**15 - 1], 9 * 10**15
    assert shares(np.array(counts), total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]
