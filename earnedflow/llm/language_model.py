"""Language-model scores by a hidden Markov model.

A hidden state emits a class of words (those with the same ending), and the class emits a
word by its share among the class's words in the corpus.  Baum-Welch counts are taken block by block
and added up; the scaled forward recursion then gives each text's exact chance.

Texts are read once and stored as blocks: the distinct words of a few thousand documents, and the
documents as numbers of those words.  A block asks for the corpus counts of each of its words
once, so neither a frequent word nor a long text makes a large group.
"""

from __future__ import annotations

import secrets

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm import hidden_markov as hmm
from earnedflow.llm.bytehash import chunks, joined, mixed, runs, span_hashes
from earnedflow.llm.tables import read, stored

CLASSES = 4096  # the last one is the end of a text
STATES, PASSES = 8, 2
#: Baum-Welch reads texts in pieces of this many words; the first model comes from about START_PIECES of them.
PIECE, START_PIECES = 256, 2000

_U = np.uint64
_END = _U((CLASSES - 1) << 52)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _packed(x: np.ndarray) -> bytes:
    return pa.compress(x.tobytes(), codec="zstd", asbytes=True)


def _unpacked(x: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(x, n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def _keys(texts) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word and text end, whose top 12 bits are its class, and each text's count of them."""
    data, starts = joined(texts)
    data = _LOWER[data]
    begin, end = runs(~_SPACE[data])
    word = span_hashes(data, begin, end)
    ending = span_hashes(data, np.maximum(begin, end - 3), end) % _U(CLASSES - 1)
    keys = (ending << _U(52)) | (word >> _U(12))
    stop = np.searchsorted(begin, starts[1:])
    return np.insert(keys, stop, _END), np.diff(stop, prepend=0) + 1


def _blocks(batches):
    for batch in batches:
        for a, b in chunks(batch["text"], 3_000_000):
            part = batch.iloc[a:b]
            keys, lengths = _keys(part["text"].tolist())
            words, tokens = np.unique(keys, return_inverse=True)
            learn = np.repeat(~part["held_out"].to_numpy(bool), lengths)
            yield pd.DataFrame({
                "block": [secrets.randbits(62)], "doc_ids": [part["doc_id"].tolist()], "held_out": [part["held_out"].tolist()],
                "lengths": [lengths.tolist()], "n_words": [len(words)], "words": [words.tobytes()],
                "seen": [_packed(np.bincount(tokens[learn], minlength=len(words)).astype(np.int32))],
                "tokens": [_packed(tokens.astype(np.int32))]})


def _shares(words: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The words in order of their group, and where each group ends."""
    group = (words % _U(groups)).astype(np.int64)
    return np.argsort(group, kind="stable"), np.cumsum(np.bincount(group, minlength=groups))[:-1]


def _corpus_counts(blocks: DataFrame, groups: int) -> DataFrame:
    """For each block and word group the training counts of the block's words; for each group a row without
    block, with the number of words and tokens of each class."""
    def asked(batches):
        for batch in batches:
            for r in batch.itertuples():
                words, seen = np.frombuffer(r.words, _U), _unpacked(r.seen, r.n_words, np.int32)
                order, cut = _shares(words, groups)
                pairs = enumerate(zip(np.split(words[order], cut), np.split(seen[order], cut)))
                yield pd.DataFrame([(g, r.block, w.tobytes(), s.tobytes()) for g, (w, s) in pairs if len(w)],
                                   columns=["share", "block", "words", "seen"])

    def added(group: pd.DataFrame) -> pd.DataFrame:
        words = np.frombuffer(b"".join(group["words"]), _U)
        seen = np.frombuffer(b"".join(group["seen"]), np.int32)
        distinct, place = np.unique(words, return_inverse=True)
        total = np.bincount(place, seen, len(distinct)).astype(np.int64)
        kind = (distinct >> _U(52)).astype(np.int64)
        classes = np.stack([np.bincount(kind[total > 0], minlength=CLASSES), np.bincount(kind, total, CLASSES).astype(np.int64)])
        answers = np.split(total[place], np.cumsum([len(w) // 8 for w in group["words"]])[:-1])
        return pd.DataFrame({"share": group["share"].iloc[0], "block": pd.array([*group["block"], None], dtype="Int64"),
                             "counts": [*(_packed(x) for x in answers), classes.tobytes()]})

    asks = blocks.select("block", "n_words", "words", "seen").mapInPandas(asked, "share int, block long, words binary, seen binary")
    return asks.groupBy("share").applyInPandas(added, "share int, block long, counts binary")


def _pieces(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of a block's training texts, and the pieces that Baum-Welch reads."""
    tokens = _unpacked(row.tokens, int(sum(row.lengths)), np.int32)
    classes = (np.frombuffer(row.words, _U) >> _U(52)).astype(np.int32)[tokens]
    lengths = np.array(row.lengths)
    starts, learn = np.cumsum(lengths) - lengths, ~np.array(row.held_out, bool)
    starts, lengths = starts[learn], lengths[learn]
    times = -(-lengths // PIECE)
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return classes, np.repeat(starts, times) + place * PIECE, np.minimum(PIECE, np.repeat(lengths, times) - place * PIECE)


def _starting_pieces(blocks: DataFrame) -> list[np.ndarray]:
    """About START_PIECES pieces of the training texts of all blocks, the same ones however texts are dealt to blocks.

    A piece is taken by a hash of its doc_id and its number in the text; those without a doc_id are taken by chance.
    """
    pieces = blocks.selectExpr(f"""sum(aggregate(zip_with(lengths, held_out, (n, h) -> if(h, 0L, ceil(n / {PIECE}))), 0L,
        (a, b) -> a + b)) as n""").first()["n"]
    share = START_PIECES / (pieces or 1)

    def picked(batches):
        for batch in batches:
            for row in batch.itertuples():
                classes, starts, lengths = _pieces(row)
                learn = ~np.array(row.held_out, bool)
                times = -(-np.array(row.lengths)[learn] // PIECE)
                place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                key = mixed(np.repeat(np.array(row.ids, np.int64)[learn], times).view(_U) + mixed(place.astype(_U)))
                take = np.flatnonzero((key >> _U(11)) / 2.0**53 < share)
                yield pd.DataFrame({"key": key[take].view(np.int64),
                                    "piece": [classes[starts[i]:starts[i] + lengths[i]].tobytes() for i in take]})

    ids = F.expr("transform(doc_ids, (x, i) -> if(x is null, xxhash64(block, i), xxhash64(x)))").alias("ids")
    rows = blocks.select(ids, "lengths", "held_out", "words", "tokens").mapInPandas(picked, "key long, piece binary").collect()
    return [np.frombuffer(r.piece, np.int32) for r in sorted(rows, key=lambda r: (r.key, bytes(r.piece)))]


def _learned(blocks: DataFrame) -> hmm.Model | None:
    """A first model from some pieces of all blocks, then Baum-Welch passes over all training texts."""
    parts = _starting_pieces(blocks)
    if not parts:
        return None
    lengths = np.array([len(p) for p in parts])
    model = hmm.started(np.concatenate(parts), np.cumsum(lengths) - lengths, lengths, CLASSES, STATES)
    sc = blocks.sparkSession.sparkContext
    for _ in range(PASSES):
        shared = sc.broadcast(model)

        def counted(batches, shared=shared):
            total = None
            for batch in batches:
                for row in batch.itertuples():
                    pieces = _pieces(row)
                    if len(pieces[1]):
                        c = hmm.expected_counts(shared.value, *pieces)
                        c = np.concatenate([c.first, c.moves.ravel(), c.symbols.ravel()])
                        total = c if total is None else total + c
            if total is not None:
                yield pd.DataFrame({"place": np.arange(len(total), dtype=np.int32), "n": total})

        counts = blocks.select("lengths", "held_out", "words", "tokens").mapInPandas(counted, "place int, n double")
        summed = counts.groupBy("place").agg(F.sum("n").alias("n")).toPandas().sort_values("place")["n"].to_numpy()
        first, moves, symbols = np.split(summed, [STATES, STATES + STATES**2])
        model = hmm.fitted(hmm.Model(first, moves.reshape(STATES, STATES), symbols.reshape(CLASSES, STATES)))
    return model


def held_out() -> Column:
    """A fixed fifth of the documents, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def language_model_scores(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words between white space, A-Z lower-cased, and one end for each text; a null text has just the
    end.  n_known counts those that training texts have; base_score is the log10 chance by
    their counts alone, score that by the hidden Markov model.  If nothing can be learned, both are that of guessing
    a word among none: each token counts as unseen.
    """
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    blocks = stored(rows.mapInPandas(_blocks, """block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>,
        n_words int, words binary, seen binary, tokens binary"""), "language_model")
    groups = blocks.count() // 8 + 16
    counts = stored(_corpus_counts(blocks, groups), "language_model")
    kinds, sizes = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for r in counts.filter("block is null").select("counts").toLocalIterator():
        kinds, sizes = np.array([kinds, sizes]) + np.frombuffer(r.counts, np.int64).reshape(2, -1)
    model = _learned(blocks) or hmm.fitted(hmm.Model(*(np.zeros(s) for s in (STATES, (STATES, STATES), (CLASSES, STATES)))))
    shared = docs.sparkSession.sparkContext.broadcast((model, kinds, sizes))

    def scored(batches):
        model, kinds, sizes = shared.value
        train = int(sizes.sum())
        for batch in batches:
            for r in batch.itertuples():
                words, lengths = np.frombuffer(r.words, _U), np.array(r.lengths)
                order, cut = _shares(words, groups)
                n = np.diff(cut, prepend=0, append=len(words))
                known = np.empty(len(words), np.int64)
                known[order] = np.concatenate([_unpacked(a["counts"], n[a["share"]], np.int64)
                                               for a in sorted(r.answers, key=lambda a: a["share"])])
                kind = (words >> _U(52)).astype(np.int64)
                base = np.log10((known + 0.5) / (train + 0.5 * (kinds.sum() + 1)))
                within = np.log10((known + 0.5) / (sizes + 0.5 * (kinds + 1))[kind])
                within[words == _END] = 0  # the only one of its class
                tokens, starts = _unpacked(r.tokens, int(lengths.sum()), np.int32), np.cumsum(lengths) - lengths
                add = lambda x: np.add.reduceat(x[tokens], starts)
                chance = hmm.log_likelihood(model, kind[tokens], starts, lengths) / np.log(10)
                yield pd.DataFrame({
                    "doc_id": pd.Series(list(r.doc_ids), dtype=object), "held_out": list(r.held_out), "n_tokens": lengths,
                    "n_known": add((known > 0).astype(np.int64)), "train_tokens": train, "base_score": add(base),
                    "score": chance + add(within)})

    answers = counts.filter("block is not null").groupBy("block").agg(F.collect_list(F.struct("share", "counts")).alias("answers"))
    return blocks.select("block", "doc_ids", "held_out", "lengths", "words", "tokens").join(answers, "block").mapInPandas(
        scored, """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double""")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """`language_model_scores` of the whole `documents` table."""
    return language_model_scores(read(spark, folder, "documents"))
