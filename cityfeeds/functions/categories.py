"""Incident category labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityfeeds.schemas import CATEGORY_LABELS


def _label_case(code: Column) -> Column:
    items = sorted(CATEGORY_LABELS.items())
    first_code, first_label = items[0]
    return reduce(
        lambda acc, kv: acc.when(code == kv[0], F.lit(kv[1])),
        items[1:],
        F.when(code == first_code, F.lit(first_label)),
    )


def decode_category(code: Column | str) -> Column:
    """Label of a category code; unlabelled codes pass through as their decimal text.

    NULL stays NULL. The code is compared as an integer, so a value read as a
    double (6.0) still finds its label.
    """
    c = F.col(code) if isinstance(code, str) else code
    as_int = c.cast("int")
    return _label_case(as_int).otherwise(as_int.cast("string"))


def lookup_category(code: Column | str) -> Column:
    """Strict dictionary lookup: unlabelled codes and NULL give NULL."""
    c = F.col(code) if isinstance(code, str) else code
    return _label_case(c.cast("int"))
