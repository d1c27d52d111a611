"""Document fingerprints by threshold-scaled sketches.

A text's shingles are all its runs of 16 bytes.  Its sketch keeps every shingle hash below a fixed fraction of
the hash range, so what is kept of a passage doesn't depend on the rest of the text: sketches of parts add up to
that of the whole, and a short text can be found within a much longer one.  Texts below 4 KB keep a larger fraction, or
there would be too little to compare; two sketches are compared at the smaller of their fractions.

A sketch is a struct of `every` (one hash in so many is kept, a power of two) and `hashes`, sorted and distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_BYTES = 16
EVERY = 64
LEAST_KEPT = 64

_LARGEST = 2**63 - 1


def sketch(text: str, shingle: int = SHINGLE_BYTES, every: int = EVERY, least: int = LEAST_KEPT) -> Column:
    """The sketch of a text column.  Null and empty texts keep nothing; a text shorter than a shingle is one shingle.

    `least` is about how many hashes a text keeps at least, if it has so many shingles.
    """
    # Each array of one turns a value into a variable, worked out once and not once for each shingle.
    # The largest power of two up to length / least, between 1 and `every`.
    scale = f"shiftleft(1L, cast(floor(log2(least({every}, greatest(1, octet_length(body) div {least})))) as int))"
    starts = f"if(octet_length(body) = 0, array(), sequence(1, greatest(1, octet_length(body) - {shingle - 1})))"
    hashes = f"transform({starts}, i -> xxhash64(substring(body, i, {shingle})) & {_LARGEST}L)"
    kept = f"array_sort(array_distinct(filter({hashes}, h -> h <= most)))"
    result = f"transform(array({_LARGEST}L div every), most -> named_struct('every', every, 'hashes', {kept}))[0]"
    return F.expr(f"transform(array(cast(coalesce({text}, '') as binary)),"
                  f" body -> transform(array({scale}), every -> {result})[0])[0]")


def _at(s: str, every: str) -> str:
    """SQL: the hashes that sketch `s` would hold if it kept one in `every`."""
    return f"filter({s}.hashes, h -> h <= {_LARGEST}L div {every})"


def merged(a: str, b: str) -> Column:
    """The sketch of two texts' shingles together."""
    every = f"greatest({a}.every, {b}.every)"
    return F.expr(f"named_struct('every', {every}, 'hashes', array_sort(array_union({_at(a, every)}, {_at(b, every)})))")


def likeness(a: str, b: str) -> Column:
    """Estimated share (0 to 1) of two texts' shingles that both have; equal sketches give 1, null sketches null."""
    every = f"greatest({a}.every, {b}.every)"
    x, y = _at(a, every), _at(b, every)
    share = f"coalesce(try_divide(size(array_intersect({x}, {y})), size(array_union({x}, {y}))), 0.0D)"
    return F.expr(f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL WHEN {a} = {b} THEN 1.0D ELSE {share} END")


def containment(a: str, b: str) -> Column:
    """Estimated share (0 to 1) of the first text's shingles that the second one has; 0 if none of them can be compared."""
    every = f"greatest({a}.every, {b}.every)"
    x, y = _at(a, every), _at(b, every)
    return F.expr(f"coalesce(try_divide(size(array_intersect({x}, {y})), size({x})), 0.0D)")


def as_text(s: str) -> Column:
    """A sketch as text: `every`, a colon, then the hashes in hexadecimal, comma-separated."""
    return F.expr(f"concat({s}.every, ':', array_join(transform({s}.hashes, h -> lower(hex(h))), ','))")


def fingerprinted(docs: DataFrame) -> DataFrame:
    """`docs` with `sketch`, in place of a column of this name; rows that repeat are fingerprinted alike."""
    return docs.drop("sketch").withColumn("sketch", sketch("text"))
