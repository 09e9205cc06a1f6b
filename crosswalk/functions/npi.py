"""Validation checks for the National Provider Identifier (NPI), the expected value of every provider code."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring, translate

from crosswalk.functions.text import width

NPI_LENGTH = 10

# Contribution of the implicit issuer prefix 80840 to every NPI's Luhn checksum.
ISSUER_PREFIX_SUM = 24


def has_npi_length(npi: Column | str) -> Column:
    """Check whether the value has the length of an NPI, regardless of its characters."""
    return width(npi) == NPI_LENGTH


def is_placeholder(npi: Column, prefixes: Sequence[str]) -> Column:
    """Check whether the value starts with a known placeholder prefix."""
    return reduce(or_, (npi.startswith(prefix) for prefix in prefixes), lit(False))


def is_well_formed(npi: Column) -> Column:
    """Check whether the value is exactly ten ASCII digits."""
    return npi.rlike(rf"\A[0-9]{{{NPI_LENGTH}}}\z")


def has_valid_check_digit(npi: Column) -> Column:
    """Check whether ten digits pass the Luhn check; null if any of the ten characters is not a digit."""
    doubled = translate(npi, "0123456789", "0246813579")
    terms = (
        substring(doubled if position % 2 else npi, position, 1).try_cast("int")
        for position in range(1, NPI_LENGTH + 1)
    )
    return sum(terms, lit(ISSUER_PREFIX_SUM)) % 10 == 0
