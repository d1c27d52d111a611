"""Grouping spelling variants: words that are one edit apart, the rare one a variant of the frequent one.

One edit moves a word's letter counts by at most two in total (L1 distance), so near words are looked up in k-d trees
over letter counts, one search for each pair of word lengths, and then compared letter by letter.  The upper part
of the tree is cut from a bounded sample and deals the words out to Spark tasks; every word lies in exactly one cell and
is looked up in all cells that an edit could reach.  Each task goes on splitting its cell in the same way.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm.tables import read, stored

SHORTEST = 7
LEAST_TIMES = 2
TIMES_MORE = 10

#: Words in a cell, about.  They are cut from a sample of about 200,000 words, drawn by a hash: enough for ten thousand cells.
CELL_WORDS = 50_000
SAMPLE_WORDS = 200_000
_SEARCHED_AT_ONCE = 48
_PAIRS_AT_ONCE = 1_000_000

#: Letters share 32 counts, which can only bring words closer together; counts stop at 63.
_COUNTS, _HIGHEST = 32, 63


def codes(words, length: int) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of code points."""
    slot = (letters % _COUNTS + np.arange(len(letters))[:, None] * _COUNTS).ravel()
    counts = np.bincount(slot.astype(np.int64), minlength=len(letters) * _COUNTS).reshape(-1, _COUNTS)
    return np.minimum(counts, _HIGHEST).astype(np.int8)


def outside(counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """L1 distance of letter counts from the box between `low` and `high`."""
    return (np.maximum(low - counts, 0) + np.maximum(counts - high, 0)).sum(-1, dtype=np.int16)


def halves(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter whose counts spread most, and the count up to which rows fall in the lower half; None if all are equal."""
    spread = counts.max(0) - counts.min(0)
    if not spread.any():
        return None
    letter = int(np.where(spread > 0, counts.std(0), -1).argmax())
    return letter, min(int(np.median(counts[:, letter])), int(counts[:, letter].max()) - 1)


@dataclass
class Cell:
    """A box of letter counts, cut in two or numbered."""

    low: np.ndarray
    high: np.ndarray
    parts: tuple[Cell, Cell] | None = None
    number: int = 0

    def reached(self, counts: np.ndarray, most: int, rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(number, rows) of each final cell within L1 distance `most` of some rows of `counts`."""
        rows = np.arange(len(counts)) if rows is None else rows
        rows = rows[outside(counts[rows], self.low, self.high) <= most]
        if len(rows) and self.parts:
            for part in self.parts:
                yield from part.reached(counts, most, rows)
        elif len(rows):
            yield self.number, rows


def cells(sample: np.ndarray, most: int) -> Cell:
    """Boxes that cover all letter counts, with at most `most` rows of the sample in each unless they are equal."""
    whole = Cell(np.zeros(_COUNTS, np.int8), np.full(_COUNTS, _HIGHEST, np.int8))
    todo, number = [(whole, sample)], 0
    while todo:
        cell, counts = todo.pop()
        cut = halves(counts) if len(counts) > most else None
        if cut is None:
            cell.number, number = number, number + 1
            continue
        letter, last = cut
        lower, upper = Cell(cell.low, cell.high.copy()), Cell(cell.low.copy(), cell.high)
        lower.high[letter], upper.low[letter] = last, last + 1
        cell.parts = lower, upper
        below = counts[:, letter] <= last
        todo += [(lower, counts[below]), (upper, counts[~below])]
    return whole


def close_counts(points: np.ndarray, searched: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of `points` and `searched` whose letter counts differ by at most `most`.

    All searches go down the tree together; each branch keeps those that can still reach its points' box.
    """
    todo = [(np.arange(len(points)), np.arange(len(searched)))]
    while todo:
        p, s = todo.pop()
        here = points[p]
        s = s[outside(searched[s], here.min(0), here.max(0)) <= most]
        cut = halves(here) if len(p) > _SEARCHED_AT_ONCE else None
        if len(s) and cut:
            below = here[:, cut[0]] <= cut[1]
            todo += [(p[below], s), (p[~below], s)]
        elif len(s):
            step = max(1, _PAIRS_AT_ONCE // (len(p) * _COUNTS))
            for i in range(0, len(s), step):
                apart = np.abs(searched[s[i:i + step], None] - here).sum(-1, dtype=np.int16)
                found, at = np.nonzero(apart <= most)
                yield p[at], s[i + found]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the rows of `a` and `b` differ by exactly one edit; b's words are as long or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    front = np.logical_and.accumulate(a == b[:, :-1], 1).sum(1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return front + back >= a.shape[1]


def same_counts(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct letter counts of the rows of code points, the row numbers sorted by them, and how many rows have each."""
    counts = letter_counts(letters)
    keys = counts.view(np.int64)
    order = np.lexsort(keys.T)
    new = np.ones(len(order), bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(1)
    first = np.flatnonzero(new)
    return counts[order[first]], order, np.diff(first, append=len(order))


def near_pairs(points: np.ndarray, searched: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of words one edit apart, given as code points.

    Words with the same letter counts are looked up once.
    """
    (p_counts, p_rows, p_sizes), (s_counts, s_rows, s_sizes) = same_counts(points), same_counts(searched)
    p_first, s_first = np.cumsum(p_sizes) - p_sizes, np.cumsum(s_sizes) - s_sizes
    found = [(np.zeros(0, np.int64),) * 2]
    for p, s in close_counts(p_counts, s_counts, 2 if points.shape[1] == searched.shape[1] else 1):
        sizes = p_sizes[p] * s_sizes[s]
        part = np.cumsum(sizes) // _PAIRS_AT_ONCE
        for k in np.unique(part):
            p_k, s_k, n = p[part == k], s[part == k], sizes[part == k]
            pair = np.repeat(np.arange(len(n)), n)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            a = p_rows[p_first[p_k][pair] + within // s_sizes[s_k][pair]]
            b = s_rows[s_first[s_k][pair] + within % s_sizes[s_k][pair]]
            near = one_edit(searched[b], points[a])
            found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, near, near_n) for each two words of `words` (word, n; distinct, not null) that are one edit apart, both ways round."""
    total = words.count()
    drawn = F.pmod(F.xxhash64("word"), F.lit(max(1, total))) < SAMPLE_WORDS
    sample = words.select("word").filter(drawn).toPandas()["word"]
    by_length = [letter_counts(codes(list(same), n)) for n, same in sample.groupby(sample.str.len())]
    counts = np.concatenate(by_length) if by_length else np.zeros((0, _COUNTS), np.int8)
    tree = cells(counts, max(20, cell_words * len(counts) // max(1, total)))

    def dealt(batches):
        for batch in batches:
            found = []
            for n, rows in batch.groupby(batch["word"].str.len()).indices.items():
                counts = letter_counts(codes(batch["word"].to_numpy()[rows], n))
                # A word lies in one cell, and is looked up among words as long (in reach of two) or longer by one (of one).
                for role, length, most in ((0, n, 0), (1, n, 2), (2, n + 1, 1)):
                    found += [(rows[at], (length, cell, role)) for cell, at in tree.reached(counts, most)]
            if found:
                where = np.repeat([at for _, at in found], [len(rows) for rows, _ in found], axis=0)
                copies = batch.iloc[np.concatenate([rows for rows, _ in found])]
                yield copies.assign(length=where[:, 0], cell=where[:, 1], role=where[:, 2]).astype({"word": object})

    def compared(same: pd.DataFrame) -> pd.DataFrame:
        roles = [same[same["role"] == role] for role in range(3)]
        found, length = [pd.DataFrame({"word": [], "near": [], "near_n": []})], int(same["length"].iloc[0])
        for role in (1, 2):
            if len(roles[0]) and len(roles[role]):
                p, s = near_pairs(codes(list(roles[0]["word"]), length), codes(list(roles[role]["word"]), length + 1 - role))
                a, b = roles[0].iloc[p], roles[role].iloc[s]
                for x, y in ((b, a), (a, b))[:role]:
                    found.append(pd.DataFrame({"word": x["word"].values, "near": y["word"].values, "near_n": y["n"].values}))
        return pd.concat(found).astype({"word": object, "near": object, "near_n": "int64"})

    cut = words.select("word", "n").mapInPandas(dealt, "word string, n long, length int, cell int, role int")
    return cut.groupBy("length", "cell").applyInPandas(compared, "word string, near string, near_n long")


def spelling_variants(runs: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct `word` of `runs` with 7 letters or more that occurs twice or more.

    n counts a word's rows and n_near its near words.  The form is the near word of largest n (ties: smallest in
    code-point order), provided that n is ten times the word's or more, else null; the root is where following the forms
    ends, the word itself without a form.  Null words are left out.
    """
    words = stored(runs.filter(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
                   .filter(F.col("n") >= LEAST_TIMES), "spelling")
    best = near_words(words, cell_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    more = -F.col("best.less") >= TIMES_MORE * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(more, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(more, -F.col("best.less")).alias("form_n")), "spelling")

    # Each turn doubles the steps taken; n grows tenfold with each step, so there are few.
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "spelling")
        on = roots.select(F.col("word").alias("at"), F.col("root").alias("further"))
        moved = roots.join(on, F.col("root") == F.col("at"), "left")
        if not moved.filter("further is not null").limit(1).count():
            break
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, word): every run of at least `shortest` Latin letters in the texts, A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """`spelling_variants` of all words of the `documents` table."""
    return spelling_variants(letter_runs(read(spark, folder, "documents")))
