"""Near-duplicate groups by BagMinHash.

A text is a bag of five-word shingles.  For every shingle a Poisson process runs
over (time, weight); its weight axis is cut into intervals that double in length, and a
point counts if it lies below the shingle's count.  The earliest point in each of 128
slots forms the signature, and two signatures agree in a slot with the probability of the
bags' weighted Jaccard similarity.  Documents that agree in a band of slots are candidates;
their bags are then compared exactly.  Documents on one long shared passage agree in bands that the whole family
has; what is similar among them is found by their rarest shingles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from earnedflow.llm.bytehash import chunks, gram_hashes, joined, mixed, runs, span_hashes
from earnedflow.llm.components import components
from earnedflow.llm.tables import read, stored

SHINGLE = 5
SIMILARITY = 0.8
SLOTS, BANDS = 128, 25  # five slots a band: at similarity 0.8 all bands miss with a chance of 5 in 100,000
TURNS = 2  # they join most copies cheaply; the result doesn't depend on their number

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), 95, *range(128, 256)]] = True
_U = np.uint64


def bags(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle and count of the distinct shingles of each text, sorted by text and shingle.

    A text of one to four words is one shingle.
    """
    data, starts = joined(texts, lower=True)
    begin, end = runs(_WORD[data])
    words = span_hashes(data, begin, end)
    doc = np.searchsorted(starts, begin, side="right") - 1
    n = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(n) - n
    whole = np.flatnonzero((n > 0) & (n < SHINGLE))
    inside = np.flatnonzero(doc[SHINGLE - 1:] == doc[:len(doc) - SHINGLE + 1]) if len(doc) >= SHINGLE else doc[:0]
    short = np.array([mixed(np.bitwise_xor.reduce(mixed(words[first[i]:first[i] + n[i]] + np.arange(n[i], dtype=_U)),
                                                  keepdims=True))[0] for i in whole], _U)
    owner = np.concatenate([doc[inside], whole])
    shingle = np.concatenate([gram_hashes(words, SHINGLE)[inside], short])
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])])[:len(owner)])
    return owner[new], shingle[new], np.diff(np.append(new, len(owner)))


def signatures(owner: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """A row of SLOTS arrival times for each text; rows of texts without shingles are infinite."""
    out = np.full(texts * SLOTS, np.inf)
    total = np.bincount(owner, count, texts)
    # By this time all slots of a text are filled, but for a few texts, which get more time.
    limit = SLOTS / np.maximum(total, 1) * (np.log(SLOTS) + 3)
    # Interval 0 is [0, 1), interval k is [2^(k-1), 2^k); each has a process of its own.
    levels = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1
    of = np.repeat(np.arange(len(owner)), levels)
    level = np.arange(len(of)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    length = np.where(level == 0, 1, low)
    key, doc, most = mixed(shingle[of] + level.astype(_U)), owner[of], count[of]

    def draws(which, salt):
        return mixed(key[which] + (step[which] * _U(2) + _U(salt)) * _U(0x9E3779B97F4A7C15))

    def waits(which):
        return -np.log(((draws(which, 0) >> _U(11)).astype(np.float64) + 0.5) / 2.0**53) / length[which]

    step, now = np.zeros(len(of), _U), np.arange(len(of))
    time = waits(now)
    while True:
        while len(now := now[time[now] <= limit[doc[now]]]):
            place = draws(now, 1)
            weight = low[now] + length[now] * ((place >> _U(20)).astype(np.float64) / 2.0**44)
            hit = weight < most[now]
            np.minimum.at(out, (doc[now] * SLOTS + (place & _U(SLOTS - 1)).astype(np.int64))[hit], time[now][hit])
            step[now] += _U(1)
            time[now] += waits(now)
        empty = np.isinf(out.reshape(texts, SLOTS)).any(axis=1) & (total > 0)
        if not empty.any():
            return out.reshape(texts, SLOTS)
        limit[empty] *= 1.5
        now = np.flatnonzero(empty[doc])


def _sketched(batches):
    rows = SLOTS // BANDS
    for batch in batches:
        for a, b in chunks(batch["text"], 3_000_000):
            owner, shingle, count = bags(batch["text"].iloc[a:b].tolist())
            times = signatures(owner, shingle, count, b - a)[:, :rows * BANDS]
            bands = gram_hashes(times.reshape(-1).view(_U), rows)[::rows].reshape(b - a, BANDS)
            bands = mixed(bands + np.arange(BANDS, dtype=_U)).view(np.int64)
            # Two sums over the bag, equal for equal bags.
            weight = mixed(shingle ^ (count.astype(_U) << _U(32)))
            sums = [np.zeros(b - a, _U) for _ in range(2)]
            np.add.at(sums[0], owner, weight)
            np.add.at(sums[1], owner, mixed(weight + _U(3)))
            some = np.bincount(owner, minlength=b - a) > 0
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[a:b].tolist(), "bag1": sums[0].view(np.int64), "bag2": sums[1].view(np.int64),
                "bands": list(bands)})[some]


def _packed(batches):
    """Each bag as a sorted set of 32-bit numbers, in which the copies of a shingle have numbers of their own."""
    for batch in batches:
        for a, b in chunks(batch["text"], 3_000_000):
            owner, shingle, count = bags(batch["text"].iloc[a:b].tolist())
            of = np.repeat(np.arange(len(owner)), count)
            copy = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            value = (mixed(shingle[of] + copy.astype(_U)) >> _U(32)).astype(np.uint32)
            order = np.lexsort((value, owner[of]))
            parts = np.split(value[order], np.searchsorted(owner[of], np.arange(1, b - a)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].tolist(), "bag": [x.tobytes() for x in parts]})


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of packed bags."""
    def one(a, b):
        a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
            return 0.0
        both = np.sort(np.concatenate([a, b]), kind="stable")
        same = np.count_nonzero(both[1:] == both[:-1])
        return same / (len(both) - same)

    return pd.Series([one(a, b) for a, b in zip(left, right)], dtype="float64")


def _candidates(bands: DataFrame, turn: int) -> DataFrame:
    """In each band one document, picked by chance, paired with the members of other groups; never more pairs than members."""
    pick = F.min(F.struct(F.xxhash64("doc_id", "band", F.lit(turn)), "doc_id", "label")).alias("lead")
    lead = bands.groupBy("band").agg(pick).select("band", F.col("lead.doc_id").alias("b"), F.col("lead.label").alias("label_b"))
    return bands.join(lead, "band").filter("label != label_b").select(
        F.col("doc_id").alias("a"), "b", F.col("label").alias("label_a"), "label_b").distinct()


def _values(batches):
    """The distinct numbers of each packed bag, one per row."""
    for batch in batches:
        sets = [np.unique(np.frombuffer(x, np.uint32)).view(np.int32) for x in batch["bag"]]
        size = np.array([len(x) for x in sets], np.int32)
        yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), size), "label": np.repeat(batch["label"].to_numpy(), size),
                            "size": np.repeat(size, size), "value": np.concatenate(sets)})


def _remaining(bands: DataFrame, packed: DataFrame) -> DataFrame:
    """All pairs of documents of different groups in `bands` that can be similar enough, by a prefix filter.

    Shingles have one order for all documents: first those within one group, then the others from rare to frequent.
    At the first shingle that two documents share, `rest` counts what each has from there on, and the overlap
    can't be larger.  So the larger document needs only its first fifth of shingles, the smaller one its first ninth.
    """
    values = stored(bands.select("doc_id", "label").distinct().join(packed, "doc_id").mapInPandas(
        _values, "doc_id long, label long, size int, value int"), "near_dedup")
    across = values.groupBy("value").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    backwards = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("value"))
    first = stored(values.join(across.filter("low < high").select("value", "n"), "value").withColumn(
        "rest", F.row_number().over(backwards)).filter(f"rest >= {SIMILARITY} * size - 1e-6").drop("n"), "near_dedup")
    # Pairs within a value's largest group are of no use, so its members meet only those of other groups.
    groups = first.groupBy("value", "label").count().groupBy("value").agg(
        F.max(F.struct("count", "label")).alias("most"), F.count("*").alias("groups")).filter("groups > 1")
    first = stored(first.join(groups, "value").select(
        "value", "doc_id", "label", "size", "rest", (F.col("label") == F.col("most.label")).alias("main")), "near_dedup")
    share = SIMILARITY / (1 + SIMILARITY)
    smaller = first.filter(f"rest >= {2 * share} * size - 1e-6").alias("a")
    able = F.expr(f"""a.value = b.value and a.label != b.label and (a.size < b.size or a.size = b.size and a.doc_id < b.doc_id)
        and least(a.rest, b.rest) >= {share} * (a.size + b.size) - 1e-6""")
    pairs = smaller.filter("not main").join(first.alias("b"), able).union(
        smaller.filter("main").join(first.filter("not main").alias("b"), able))
    return pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), F.col("a.label").alias("label_a"),
                        F.col("b.label").alias("label_b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its group), class_size, kept (it is that one).

    Groups are the connected components of links of weighted Jaccard similarity 0.8 or more.  Equal bags are
    joined first, so copies cost nothing later.  In each of a few turns the members of a band are compared with one
    of them; then documents in bands that still hold several groups are compared with all that can be similar.  Texts
    without words, null ones too, stand alone.  Rows without a doc_id are left out, and rows that share one are
    one document, with any of their texts.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    sketches = stored(docs.mapInPandas(_sketched, "doc_id long, bag1 long, bag2 long, bands array<long>"), "near_dedup")
    bags_of = sketches.groupBy("bag1", "bag2").agg(F.min("doc_id").alias("same_id"))
    alike = sketches.select("doc_id", "bag1", "bag2").join(bags_of, ["bag1", "bag2"]).groupBy("doc_id").agg(
        F.min("same_id").alias("same_id"))
    alike = stored(alike, "near_dedup")
    single = alike.filter("doc_id = same_id").select("doc_id")
    bands = sketches.join(single, "doc_id").select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    bands = stored(bands.join(shared, "band"), "near_dedup")
    packed = docs.join(bands.select("doc_id").distinct(), "doc_id").mapInPandas(_packed, "doc_id long, bag binary")
    packed = stored(packed.dropDuplicates(["doc_id"]), "near_dedup")

    grouped = alike.select("doc_id", F.col("same_id").alias("class_id"))
    bands = bands.withColumn("label", F.col("doc_id"))
    for turn in range(TURNS + 1):
        compared = (
            (_candidates(bands, turn) if turn < TURNS else _remaining(bands, packed))
            .join(packed.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(packed.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b")), "b")
        )
        links = stored(compared.filter(_similarity("bag_a", "bag_b") >= SIMILARITY).select(
            F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct(), "near_dedup")
        if not links.limit(1).count():
            continue
        joined_groups = components(links)
        grouped = stored(grouped.join(joined_groups, F.col("class_id") == F.col("node"), "left").select(
            "doc_id", F.coalesce("label", "class_id").alias("class_id")), "near_dedup")
        if turn == TURNS:
            break
        bands = bands.join(joined_groups.withColumnRenamed("label", "new"), F.col("label") == F.col("node"), "left").select(
            "band", "doc_id", F.coalesce("new", "label").alias("label"))
        several = bands.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
        bands = stored(bands.join(several.select("band"), "band"), "near_dedup")

    sizes = grouped.groupBy("class_id").agg(F.count("*").alias("size")).filter("size > 1")
    grouped = grouped.join(sizes, "class_id")
    everyone = docs.select("doc_id").distinct()
    return everyone.join(grouped, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("class_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """`near_duplicates` of the whole `documents` table."""
    return near_duplicates(read(spark, folder, "documents"))
