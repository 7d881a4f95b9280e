"""Column helpers for texts, shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays. Null stays null."""
    plain = ~text.rlike(r"[^\x00-\x7F]")
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once. The optimiser puts a column's
    expression wherever the column is used, also inside lambda functions, which
    would then compute it again for every element."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), F.lit(0))


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text, to pair up results computed apart.
    Always used together with the id itself."""
    return F.xxhash64(F.col(id_col), F.col(text_col))
