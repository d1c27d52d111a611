"""Removal of repeated passages by prefix-free parsing.

The smallest rolling hash in every window of 50 bytes triggers a phrase: the windows that
have the same trigger, joined.  Equal windows have equal triggers, so a passage that repeats is made
of phrases that other documents have too, but for its two ends.  Phrases whose trigger occurs in one document
only can't repeat and are set aside.  The others form a dictionary, in which each phrase stands once however
often it occurs.  Where several phrases share a trigger, their suffixes are sorted: those that begin with the same 50
bytes are neighbours, and the smallest doc_id of such a run decides which copies go.  A phrase reaches far enough
beyond its last window for that, so the order of the phrases within documents is not needed.
"""

from __future__ import annotations

import hashlib
import secrets

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm.bytehash import chunks, joined, mixed
from earnedflow.llm.tables import read, stored

LENGTH = 50
TRIGGER = 24  # bytes that the rolling hash covers
WIDEST = 2 * LENGTH - TRIGGER  # bytes of the longest phrase
CHARS = 2_000_000  # of text in a block
NO_ID = 2**63 - 1

_U = np.uint64
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=_U)
_STEP, _BACK = _U(0xD6E8FEB86659FD93), _U(pow(0xD6E8FEB86659FD93, -1, 2**64))
_PLACE = _U((1 << 28) - 1)


class Phrases:
    """The phrases of a block of texts: where each starts, its trigger, and how many windows it joins."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        n = len(data) - TRIGGER + 1
        self.start = self.trigger = self.windows = np.zeros(0, np.int64)
        self.key = np.zeros(0, _U)
        if len(data) <= LENGTH:
            return
        # A hash of every TRIGGER bytes, from sums of values times powers; the power of the place is taken out again.
        power = np.full(len(data), _STEP)
        power[0] = 1
        total = np.zeros(len(data) + 1, _U)
        np.cumsum(_VALUES[data] * np.cumprod(power, out=power), out=total[1:])
        power[:] = _BACK
        power[0] = 1
        keys = mixed((total[TRIGGER:] - total[:n]) * np.cumprod(power, out=power)[:n])
        # The smallest hash in each window, with its place in the low bits; the first of equal ones wins.
        least, width = (keys & ~_PLACE) | np.arange(n, dtype=_U), 1
        span = LENGTH - TRIGGER + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[:width - span], least[span - width:])
        at = (least & _PLACE).astype(np.int64)
        size = np.diff(starts) - 1
        inside = np.zeros(len(data) + 1, np.int8)  # windows that begin and end in one text
        long = size >= LENGTH
        inside[starts[:-1][long]] += 1
        inside[starts[:-1][long] + size[long] - LENGTH + 1] -= 1
        inside = np.cumsum(inside[:len(at)], dtype=np.int8).astype(bool)
        new = inside & np.concatenate([[True], (at[1:] != at[:-1]) | ~inside[:-1]])
        self.start = np.flatnonzero(new)
        self.windows = np.bincount(np.cumsum(new)[inside] - 1, minlength=len(self.start))
        self.trigger = at[self.start] - self.start
        self.key = keys[at[self.start]]

    def texts(self, data: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The chosen phrases' bytes, filled up with zeros, then the trigger's place and the number of windows."""
        length = self.windows[chosen] + LENGTH - 1
        place = np.arange(WIDEST)
        out = np.zeros((len(chosen), WIDEST + 2), np.uint8)
        inside = place < length[:, None]
        out[:, :WIDEST] = np.where(inside, data[np.minimum(self.start[chosen, None] + place, len(data) - 1)], 0)
        out[:, WIDEST], out[:, WIDEST + 1] = self.trigger[chosen] + 1, self.windows[chosen]
        return out


def _packed(x: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(x).tobytes(), codec="zstd", asbytes=True)


def _unpacked(x: bytes, size: int) -> bytes:
    return pa.decompress(x, size, codec="zstd", asbytes=True)


def _ids(doc_ids) -> np.ndarray:
    return np.array([NO_ID if i is None or i != i else i for i in doc_ids], np.int64)


def _parts(keys: np.ndarray, shares: int) -> list[np.ndarray]:
    """Places of the keys by their share of the work."""
    share = (keys % _U(shares)).astype(np.int64)
    return np.split(np.argsort(share, kind="stable"), np.cumsum(np.bincount(share, minlength=shares))[:-1])


def _blocks(batches):
    for batch in batches:
        for a, b in chunks(batch["text"], CHARS):
            data, starts = joined(batch["text"].iloc[a:b].tolist())
            yield pd.DataFrame({"block": [secrets.randbits(62)], "doc_ids": [batch["doc_id"].iloc[a:b].astype(object).tolist()],
                                "starts": [starts.tolist()], "data": [_packed(data)]})


def _opened(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, Phrases]:
    starts = np.array(row.starts, np.int64)
    data = np.frombuffer(_unpacked(row.data, int(starts[-1])), np.uint8)
    return data, starts, _ids(row.doc_ids), Phrases(data, starts)


def _triggers(phrases: Phrases) -> np.ndarray:
    """The distinct triggers, shortened to 48 bits: a chance match only costs a look at the phrases."""
    return np.unique(phrases.key >> _U(16))


def _shared_triggers(blocks: DataFrame, shares: int) -> DataFrame:
    """(block, share, found): a bit for each of the block's triggers in the share, set if another block has it too."""
    def asked(batches):
        for batch in batches:
            for r in batch.itertuples():
                keys = _triggers(_opened(r)[3])
                for share, part in enumerate(_parts(keys, shares)):
                    if len(part):
                        low = keys[part].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
                        yield pd.DataFrame({"share": [share], "block": [r.block], "keys": [low.tobytes()]})

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        wide = np.zeros((sum(map(len, group["keys"])) // 6, 8), np.uint8)
        wide[:, :6] = np.frombuffer(b"".join(group["keys"]), np.uint8).reshape(-1, 6)
        _, place, times = np.unique(wide.view("<u8").ravel(), return_inverse=True, return_counts=True)
        found = np.split(times[place] > 1, np.cumsum([len(k) // 6 for k in group["keys"]])[:-1])
        return pd.DataFrame({"block": group["block"], "share": group["share"], "found": [np.packbits(f).tobytes() for f in found]})

    return blocks.select("block", "doc_ids", "starts", "data").mapInPandas(asked, "share int, block long, keys binary").groupBy(
        "share").applyInPandas(compared, "block long, share int, found binary")


def _repeating(phrases: Phrases, starts: np.ndarray, found: list, shares: int) -> np.ndarray:
    """The phrases whose trigger occurs in several documents, of this block or others."""
    keys, place = np.unique(phrases.key >> _U(16), return_inverse=True)
    doc = np.searchsorted(starts, phrases.start, side="right")
    first, last = np.full(len(keys), NO_ID), np.zeros(len(keys), np.int64)
    np.minimum.at(first, place, doc)
    np.maximum.at(last, place, doc)
    shared, parts = first < last, _parts(keys, shares)
    for answer in found:
        part = parts[answer["share"]]
        shared[part] |= np.unpackbits(np.frombuffer(answer["found"], np.uint8), count=len(part)).astype(bool)
    return np.flatnonzero(shared[place])


def _entries(data, starts, ids, phrases: Phrases, chosen: np.ndarray, shares: int):
    """The block's dictionary: distinct phrases with the smallest doc_id of each, the entry of each chosen phrase, and
    the entries of each share."""
    texts = phrases.texts(data, chosen)
    # The last byte is never zero, so fixed-size strings compare all bytes.
    _, first, entry = np.unique(texts.view(f"S{WIDEST + 2}").ravel(), return_index=True, return_inverse=True)
    smallest = np.full(len(first), NO_ID)
    np.minimum.at(smallest, entry, ids[np.searchsorted(starts, phrases.start[chosen], side="right") - 1])
    return texts[first], smallest, entry, _parts(phrases.key[chosen][first] >> _U(16), shares)


def _suffix_owners(texts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For every window of every phrase, row by row, the smallest doc_id that has its 50 bytes."""
    _, first, entry = np.unique(texts.view(f"S{WIDEST + 2}").ravel(), return_index=True, return_inverse=True)
    smallest = np.full(len(first), NO_ID)
    np.minimum.at(smallest, entry, owners)
    phrases, windows = texts[first], texts[first, -1].astype(np.int64)
    begin = np.cumsum(windows) - windows
    result = np.repeat(smallest, windows)
    at = phrases[:, WIDEST].astype(np.int64) - 1
    triggers = np.take_along_axis(phrases, at[:, None] + np.arange(TRIGGER), axis=1).copy().view(f"S{TRIGGER}").ravel()
    _, same, times = np.unique(triggers, return_inverse=True, return_counts=True)
    several = np.flatnonzero(times[same] > 1)
    if len(several):
        row = np.repeat(several, windows[several])
        shift = np.arange(len(row)) - np.repeat(np.cumsum(windows[several]) - windows[several], windows[several])
        suffixes = np.lib.stride_tricks.sliding_window_view(phrases[:, :WIDEST], LENGTH, axis=1)[row, shift]
        _, run = np.unique(np.ascontiguousarray(suffixes).view(f"S{LENGTH}").ravel(), return_inverse=True)
        least = np.full(run.max() + 1, NO_ID)
        np.minimum.at(least, run, smallest[row])
        result[begin[row] + shift] = least[run]
    count = windows[entry]
    return result[np.repeat(begin[entry], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]


def _owners(blocks: DataFrame, shares: int) -> DataFrame:
    """(block, share, n, owners): for the windows of the block's dictionary entries in the share, the first owner."""
    def asked(batches):
        for batch in batches:
            for r in batch.itertuples():
                data, starts, ids, phrases = _opened(r)
                chosen = _repeating(phrases, starts, r.found, shares)
                if len(chosen):
                    texts, smallest, _, parts = _entries(data, starts, ids, phrases, chosen, shares)
                    for share, part in enumerate(parts):
                        if len(part):
                            yield pd.DataFrame({"share": [share], "block": [r.block], "n": [len(part)],
                                                "texts": [_packed(texts[part])], "ids": [_packed(smallest[part])]})

    def sorted_out(group: pd.DataFrame) -> pd.DataFrame:
        texts = np.frombuffer(b"".join(_unpacked(t, n * (WIDEST + 2)) for t, n in zip(group["texts"], group["n"])), np.uint8)
        texts = texts.reshape(-1, WIDEST + 2)
        owners = np.frombuffer(b"".join(_unpacked(t, n * 8) for t, n in zip(group["ids"], group["n"])), np.int64)
        windows = np.add.reduceat(texts[:, -1].astype(np.int64), np.cumsum(group["n"]) - group["n"])
        answers = np.split(_suffix_owners(texts, owners), np.cumsum(windows)[:-1])
        return pd.DataFrame({"block": group["block"], "share": group["share"], "n": windows, "owners": [_packed(a) for a in answers]})

    return blocks.mapInPandas(asked, "share int, block long, n int, texts binary, ids binary").groupBy("share").applyInPandas(
        sorted_out, "block long, share int, n int, owners binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes that stay).

    A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller doc_id.  Null texts
    are empty.  Rows without a doc_id come after all others, and rows that share one don't count against each other.
    """
    blocks = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        _blocks, "block long, doc_ids array<long>, starts array<long>, data binary"), "repeated_text")
    shares = blocks.count() // 8 + 16

    def gathered(answers, name):
        columns = [c for c in answers.columns if c != "block"]
        return answers.groupBy("block").agg(F.collect_list(F.struct(*columns)).alias(name))

    found = gathered(stored(_shared_triggers(blocks, shares), "repeated_text"), "found")
    known = blocks.join(found, "block", "left").withColumn("found", F.coalesce("found", F.array().cast(found.schema["found"].dataType)))
    owners = gathered(stored(_owners(known, shares), "repeated_text"), "owners")

    def cut(batches):
        for batch in batches:
            for r in batch.itertuples():
                data, starts, ids, phrases = _opened(r)
                edge = np.zeros(len(data) + 1, np.int32)
                chosen = _repeating(phrases, starts, r.found, shares)
                if len(chosen):
                    texts, _, entry, parts = _entries(data, starts, ids, phrases, chosen, shares)
                    windows = texts[:, -1].astype(np.int64)
                    begin, first = np.cumsum(windows) - windows, np.empty(windows.sum(), np.int64)
                    for a in r.owners:
                        part = parts[a["share"]]
                        n = windows[part]
                        to = np.repeat(begin[part], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                        first[to] = np.frombuffer(_unpacked(a["owners"], a["n"] * 8), np.int64)
                    n = windows[entry]
                    shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    at = np.repeat(phrases.start[chosen], n) + shift
                    own = ids[np.searchsorted(starts, at, side="right") - 1]
                    gone = at[first[np.repeat(begin[entry], n) + shift] < own]
                    np.add.at(edge, gone, 1)
                    np.add.at(edge, gone + LENGTH, -1)
                out = np.cumsum(edge[:-1]) > 0
                rows = []
                for i, (a, b) in enumerate(zip(starts[:-1], starts[1:] - 1)):
                    mask = out[a:b]
                    kept = data[a:b][~mask].tobytes()
                    spans = int(np.count_nonzero(mask[1:] & ~mask[:-1]) + mask[:1].sum())
                    rows.append((r.doc_ids[i], b - a, int(mask.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
                out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
                yield out.assign(doc_id=pd.array([None if i == NO_ID else i for i in ids], dtype="Int64"))

    return known.join(owners, "block", "left").withColumn(
        "owners", F.coalesce("owners", F.array().cast(owners.schema["owners"].dataType))).mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What `without_repeats` takes from each text of the whole `documents` table."""
    return without_repeats(read(spark, folder, "documents")).drop("kept")
