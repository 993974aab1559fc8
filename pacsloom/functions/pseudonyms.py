"""Keyed pseudonyms for identifiers."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_SECRET = 16


def pseudonym(column: str, secret: str, kind: str) -> Column:
    """A pseudonym of letters and digits for each text of ``column``; null stays null.

    It is the HMAC-SHA-256 of the text. Without the secret nobody can work it out
    from an identifier, also not by trying all identifiers. Equal texts of different
    ``kind`` get different pseudonyms.

    This is worked out in Python because SQL would need the secret as a literal, and
    literals show in query plans and event logs.
    """
    if not secret or len(secret) < LEAST_SECRET:
        raise ValueError(f"pseudonyms need a secret of at least {LEAST_SECRET} characters")
    key = hmac.digest(secret.encode(), kind.encode(), "sha256")

    def name(values: pd.Series) -> pd.Series:
        return values.map(lambda text: hmac.digest(key, text.encode(), "sha256").hex(), na_action="ignore")

    return F.pandas_udf(name, "string")(column)
