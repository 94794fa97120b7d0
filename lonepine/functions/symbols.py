"""Normalization of user-entered ticker symbols."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_symbol(symbol: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters only. Return null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(symbol), ascii_lowercase, ascii_uppercase), F.lit("")
    )
