"""Prefixed business ids such as ``SO12345`` and ``AW00000042``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefixed_pattern(prefix: str) -> str:
    """Case-insensitive regex for ``prefix`` followed only by decimal digits."""
    return f"^(?i){re.escape(prefix)}([0-9]+)$"


def parse_prefixed_number(c, prefix: str) -> Column:
    """The number in a prefixed id, or null.

    Blanks around the id are ignored and the prefix matches in any case;
    anything else (other text, an empty number, a value too large for a
    bigint) yields null rather than an error.
    """
    text = F.trim(_as_col(c))
    digits = F.regexp_extract(text, prefixed_pattern(prefix), 1)
    return F.when(text.rlike(prefixed_pattern(prefix)), digits.try_cast("long"))


def normalise_prefixed(c) -> Column:
    """Trimmed, upper-cased id text: ``' so12 '`` becomes ``'SO12'``."""
    return F.upper(F.trim(_as_col(c)))


def format_prefixed(number, prefix: str, width: int = 0) -> Column:
    """``prefix`` plus the number zero-padded to ``width`` digits, never truncated.

    A null number gives null, not the text ``'null'``.
    """
    n = _as_col(number).cast("long")
    pattern = f"{prefix}%0{width}d" if width else f"{prefix}%d"
    return F.when(n.isNotNull(), F.format_string(pattern, n))
