"""National health number check digit (modulus 11)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Issuers under which a patient identifier is a national health number.
NHS_ISSUERS = ("NHS", "2.16.840.1.113883.2.1.4.1")


def digits_only(col: Column) -> Column:
    return F.regexp_replace(col, "[^0-9]", "")


def mod11_check(digits: Column) -> Column:
    """Expected last digit of ten digits, or 10 when no digit can be valid.

    The first nine digits are weighted 10 down to 2; the check is
    ``11 - sum mod 11``, where 11 stands for 0. Null unless ten digits.
    """
    weighted = sum(F.substring(digits, i, 1).try_cast("int") * (11 - i) for i in range(1, 10))
    return F.when(F.length(digits) == 10, F.pmod(11 - F.pmod(weighted, F.lit(11)), F.lit(11)))


def _checked(digits: Column) -> Column:
    """The digits when their check digit holds, else null; 10 equals no digit."""
    return F.when(mod11_check(digits) == F.substring(digits, 10, 1).try_cast("int"), digits)


def with_nhs_check(df: DataFrame, patient_id: str, issuer: str, out: str = "valid") -> DataFrame:
    """Add boolean ``out``: the issuer is national and the check digit holds.

    ``_nhs_digits`` holds the digits where the check digit holds. A lambda names
    the stripped text, so a filter on ``out`` that moves down to the scan does
    not strip it again for each digit.
    """
    digits = F.transform(F.array(digits_only(F.col(patient_id))), _checked)[0]
    national = F.coalesce(F.col(issuer).isin(*NHS_ISSUERS), F.lit(False))
    return df.withColumn("_nhs_digits", digits).withColumn(out, national & F.col("_nhs_digits").isNotNull())
