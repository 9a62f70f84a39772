"""Dotted category paths such as ``electronics.audio.headphone``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_levels(code: Column, levels: int = 3) -> list[Column]:
    """First ``levels`` pieces of a dotted code; a missing level is null.

    ``get`` returns null past the end of the array, where ``split(...)[i]``
    would raise under ANSI mode.  A null code gives nulls at every level.
    """
    parts = F.split(code, r"\.")
    return [F.get(parts, i) for i in range(levels)]
