"""Quality rules whose cutoffs keep the risk of rejecting good documents in bounds.

Each rule compares one measure of a text with a cutoff.  Per stratum, one half
of the labelled documents proposes a path: from no rejection at all, one cutoff
after another is lowered, the most useful first.  The other half is held out and
tests the path step by step: a step is safe if the exact upper bound of the
share of good documents that all rules reject together stays below the limit.
The first step that isn't ends the path, so the tests of one stratum need no
correction among themselves; the allowed error is divided among the strata.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.graphs import written
from carbonlens.llm.words import BLANK, Words, repeats, slices, windows

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
CAPITALS = np.zeros(256, dtype=bool)
CAPITALS[ord("A"):ord("Z") + 1] = True
LINES = np.zeros(256, dtype=bool)
LINES[10] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")
#: Measures compared with cutoffs, as expressions over the counts; each lies between 0 and 1 or is cut there.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeats": "n_repeat_words / n_words",
    "dup_lines": "n_dup_lines / n_lines",
    "capitals": "n_capitals / word_chars",
}
#: Cells of a measure; cell k begins at (k / GRID) ** 2, so small shares are told apart.
GRID = 50


def measure(column: pa.Array) -> np.ndarray:
    """The MEASURES of each text, one row per text."""
    words = Words(column)
    data, bounds, rows = words.data, words.bounds, words.rows
    low, high = int(bounds[0]), int(bounds[-1])
    part = data[low:high]
    out = np.zeros((len(bounds) - 1, len(MEASURES)), dtype=np.int64)
    count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds - low])
    out[:, 0] = words.counts
    out[:, 1] = count(~BLANK[part] & ((part & 0xC0) != 0x80))
    out[:, 2] = count(SYMBOLS[part])
    out[:, 5] = count(CAPITALS[part])

    lines = Words(column, blank=LINES)
    worded = np.searchsorted(words.begin, lines.end) > np.searchsorted(words.begin, lines.begin)
    owner = lines.rows[worded]
    later = repeats(owner, lines.hashes[worded])[1]
    out[:, 3] = np.bincount(owner[later], minlength=len(out))
    out[:, 6] = np.bincount(owner, minlength=len(out))

    three = windows(words.hashes, 3)
    start = np.flatnonzero(rows[:len(three)] == rows[len(rows) - len(three):])
    twice = start[repeats(rows[start], three[start])[0]]
    covered = np.zeros(len(rows), dtype=bool)
    for k in range(3):
        covered[twice + k] = True
    out[:, 4] = np.bincount(rows[covered], minlength=len(out))
    return out


def most_likely_rate(failures: int, trials: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a rate, wrong with probability ``error`` at most."""
    if failures >= trials:
        return 1.0
    ways = [lgamma(trials + 1) - lgamma(i + 1) - lgamma(trials - i + 1) for i in range(failures + 1)]
    low, high = failures / trials, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        if rate >= 1 or sum(exp(w + i * log(rate) + (trials - i) * log1p(-rate)) for i, w in enumerate(ways)) < error:
            high = rate
        else:
            low = rate
    return high


def propose_path(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """The step at which each cell of each rule begins to reject, from counts ``[rule, cell]``.

    Next always comes the rule whose further lowering costs the fewest good
    documents for the bad ones it catches.  A rule's higher cells come first.
    Cell 0, a measure of about nothing, never rejects.
    """
    steps = np.full(good.shape, good.size, dtype=np.int64)
    edges = [GRID] * len(good)
    step = 0
    while max(edges) > 1:
        best = None
        for rule, edge in enumerate(edges):
            if edge > 1:
                lost, caught = np.cumsum(good[rule, 1:edge][::-1]), np.cumsum(bad[rule, 1:edge][::-1])
                cost = (lost + 0.5) / (caught + 0.5)
                reach = int(np.argmin(cost))
                if best is None or cost[reach] < best[0]:
                    best = (cost[reach], rule, edge - 1 - reach)
        _, rule, low = best
        for cell in range(edges[rule] - 1, low - 1, -1):
            steps[rule, cell] = step
            step += 1
        edges[rule] = low
    return steps


def last_safe_step(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int:
    """The most useful step before the first unsafe one; -1 if there is none.

    ``good`` and ``bad`` count held-out documents by the step that first rejects them.
    """
    lost, caught = np.cumsum(good), np.cumsum(bad)
    best, chosen = 0.0, -1
    bound, tested = 0.0, -1
    for step in range(len(good) - 1):
        if lost[step] != tested:
            tested = lost[step]
            bound = most_likely_rate(int(tested), int(lost[-1]), error)
        if bound > risk:
            break
        gain = caught[step] / max(1, caught[-1]) - 10 * lost[step] / max(1, lost[-1])
        if gain > best:
            best, chosen = gain, step
    return chosen


def apply_quality_rules(documents: DataFrame, labelled: DataFrame, stratum: str = "lang",
                        risk: float = 0.03, confidence: float = 0.95) -> DataFrame:
    """``(doc_id, *MEASURES, base_failed, kept, failed_rule)`` for every row of ``documents (doc_id, text, <stratum>)``.

    ``labelled (doc_id, label)`` marks good (1) and bad (0) documents.  In every
    stratum, all rules together reject at most a share ``risk`` of the good
    documents that pass the base rules; with probability ``confidence`` that
    holds for all strata at once.  Where too few labels are held out to show it,
    nothing is rejected.  ``base_failed`` is fixed: fewer than 50 words, or over
    half of the words in repeated windows.

    A null text has no words and fails; a null stratum is a stratum of its own.
    Labels that are null or name no document are not used.  Repeated rows are
    judged each; other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("stratum"), *(pa.array(x) for x in found.T.copy())],
                    names=["doc_id", "stratum", *MEASURES])

    shape = ", ".join(["doc_id bigint", "stratum string", *(f"{m} bigint" for m in MEASURES)])
    measured = written(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col(stratum).cast("string").alias("stratum"), "text"
    ).mapInArrow(count, shape), "measures")
    base = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    rates = {name: F.coalesce(F.expr(f"try_divide({rule.split(' / ')[0]}, {rule.split(' / ')[1]})"), F.lit(0.0))
             for name, rule in RULES.items()}
    cells = F.array(*(F.least(F.floor(F.sqrt(rate) * GRID), F.lit(GRID - 1)).cast("int") for rate in rates.values()))

    known = labelled.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)").distinct()
    judged = (measured.where(~base).join(known, "doc_id")
              .select("doc_id", "stratum", "label", cells.alias("cells")).distinct()
              .withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 2 = 1")))
    proposals = (judged.where("not held_out").select("stratum", "label", F.posexplode("cells").alias("rule", "cell"))
                 .groupBy("stratum", "rule", "label", "cell").count().collect())
    counts = {row["stratum"]: np.zeros((2, len(RULES), GRID), dtype=np.int64) for row in proposals}
    for row in proposals:
        counts[row["stratum"]][row["label"], row["rule"], row["cell"]] = row["count"]
    paths = {stratum: propose_path(*count[::-1]) for stratum, count in counts.items()}

    spark = documents.sparkSession
    known_paths = spark.createDataFrame([(s, p.tolist()) for s, p in paths.items()], "of string, path array<array<int>>")
    first = F.array_min(F.transform("cells", lambda cell, rule: F.get(F.get("path", rule), cell)))
    tested = (judged.where("held_out").join(known_paths, F.col("stratum").eqNullSafe(F.col("of")))
              .groupBy("stratum", "label", first.alias("step")).count().collect())
    held_out = {stratum: np.zeros((2, len(RULES) * GRID + 1), dtype=np.int64) for stratum in paths}
    for row in tested:
        held_out[row["stratum"]][row["label"], row["step"]] = row["count"]
    error = (1 - confidence) / max(1, len(paths))
    cutoffs = []
    for stratum, path in paths.items():
        rejects = path <= last_safe_step(*held_out[stratum][::-1], risk, error)
        cutoffs.append((stratum, [int(np.argmax(cells)) if cells.any() else GRID for cells in rejects]))
    limits = spark.createDataFrame(cutoffs, "of string, cutoffs array<int>")

    failed = F.coalesce(*(F.when(F.get(cells, F.lit(rule)) >= F.get("cutoffs", F.lit(rule)), F.lit(name))
                          for rule, name in enumerate(RULES)))
    return (measured.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select("doc_id", *MEASURES, base.alias("base_failed"), (~base & failed.isNull()).alias("kept"),
                    failed.alias("failed_rule")))
