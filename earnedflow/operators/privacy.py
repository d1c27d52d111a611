"""Pseudonymizing operator names.

Each distinct name gets a stable alias from a salted SHA-256 digest, computed
row by row inside the JVM: equal names give equal aliases across the whole
table and across runs with the same salt, no shuffle or name-to-alias map is
needed, and the map never exists outside the salt's holder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALIAS_PREFIX = "#"


def operator_alias(name, salt: str):
    """A salted alias: '#' and the whole SHA-256 digest of salt and name; null for a null name.

    The digest's letters are written as punctuation, so an alias never equals or
    contains a name with a letter in it.
    """
    c = F.col(name) if isinstance(name, str) else name
    digest = F.sha2(F.concat(F.lit(salt), F.lit("\u0000"), c), 256)
    return F.when(c.isNotNull(), F.concat(F.lit(ALIAS_PREFIX), F.translate(digest, "abcdef", "-_.:;+")))


def pseudonymize_operators(cleaned: DataFrame, salt: str) -> DataFrame:
    """The log with ``operator`` replaced by ``operator_alias``; the names are dropped."""
    return cleaned.withColumn("operator_alias", operator_alias("operator", salt)).drop("operator")
