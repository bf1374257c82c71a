"""Pseudonyms for people, under which logins and people commands work out the same.

Two e-mails, or two documents, count as equal whatever their case and accents, so all
spellings of a value get the pseudonym of one of them.  A pseudonym is a keyed digest
(HMAC-SHA256): without the secret nobody can compute it for a guessed value.  The secret
travels inside a Python function, so that it stands in no query plan or event log, and
the list of values with their pseudonyms is never stored.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import code_points, folded
from ..sources.schema import DOCUMENT_MAX, EMAIL_MAX, NAME_MAX

DIGITS = 40
IGNORED = "\u200b"  # a zero-width space: comparison that ignores case and accents skips it


def _keyed_digest(secret: str, kind: str):
    @F.pandas_udf("string")
    def digest(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(secret.encode(), f"{kind}:{v}".encode(), hashlib.sha256).hexdigest()[:DIGITS],
                          na_action="ignore")
    return digest


def _sized(code: Column, original: str, limit: int) -> Column:
    """``code``, made longer than ``limit`` if the original is, without making it a different value."""
    return F.when(code_points(original) > limit, F.rpad(code, limit + 1, IGNORED)).otherwise(code)


def _codes(tables: list[DataFrame], field: str, limit: int, secret: str) -> DataFrame:
    """(field, code) for each spelling in ``tables`` that is not empty."""
    spellings = reduce(DataFrame.union, [t.select(field) for t in tables]).where(F.col(field) != "").distinct()
    spellings = spellings.withColumn("key", folded(field))
    first = spellings.groupBy("key").agg(F.min(field).alias("first"))
    # Values of nothing but ignored characters equal the empty text, and so must their pseudonyms.
    code = F.when(F.col("key") == "", F.lit(IGNORED)).otherwise(_keyed_digest(secret, field)("first"))
    return spellings.join(first, "key").select(field, _sized(code, field, limit).alias("code"))


def _replaced(table: DataFrame, field: str, codes: DataFrame) -> DataFrame:
    """``table`` with codes for the values of ``field``; NULL and empty ones stay."""
    return table.join(codes, field, "left").withColumn(field, F.coalesce("code", field)).select(table.columns)


def pseudonymise_people(users: DataFrame, commands: DataFrame, logins: DataFrame,
                        secret: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Copies of the three tables with pseudonyms for all names, e-mails and documents.

    All rows and other columns stay, as do NULL and empty values.  Pseudonyms are equal
    across the tables exactly when the originals are, ignoring case and accents, and too
    long for their column exactly when the originals are.
    """
    emails = _codes([users, commands], "email", EMAIL_MAX, secret)
    documents = _codes([users, commands, logins], "document", DOCUMENT_MAX, secret)
    name = F.when(F.col("name") == "", "").otherwise(_sized(_keyed_digest(secret, "name")("name"), "name", NAME_MAX))
    people = [_replaced(_replaced(t.withColumn("name", name), "email", emails), "document", documents) for t in (users, commands)]
    return people[0], people[1], _replaced(logins, "document", documents)
