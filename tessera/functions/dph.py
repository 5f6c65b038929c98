"""The DPH weighting model (Amati et al., TREC 2007) as one Column expression.

``arithmetic='truncated'`` floors the mean document length and the ratio N / cf, as
integer arithmetic on long values would; ``'exact'`` uses the published formula.
A zero logarithm argument yields -Infinity (Spark's ``log2(0)`` is NULL, which a
later ``sum`` would silently skip).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ARITHMETIC_MODES = ("truncated", "exact")
# Relative frequency used when a term makes up the whole document, so that 1 - f > 0.
WHOLE_DOCUMENT_FREQUENCY = 0.99999


def check_arithmetic(arithmetic: str) -> str:
    if arithmetic not in ARITHMETIC_MODES:
        raise ValueError(f"arithmetic must be one of {ARITHMETIC_MODES}, not {arithmetic!r}")
    return arithmetic


def mean_length(total_length: Column, n_docs: Column, arithmetic: str) -> Column:
    """Mean document length; floored when truncated, NULL for an empty corpus."""
    check_arithmetic(arithmetic)
    exact = F.try_divide(total_length.cast("double"), n_docs.cast("double"))
    return F.floor(exact).cast("double") if arithmetic == "truncated" else exact


def _log2_or_minus_infinity(x: Column) -> Column:
    return F.when(x > 0, F.log2(x)).otherwise(F.lit(float("-inf")))


def dph(tf: Column, dl: Column, cf: Column, avg_length: Column, n_docs: Column,
        arithmetic: str = "truncated") -> Column:
    """DPH weight of a term occurring ``tf`` times in a document of length ``dl``.

    ``avg_length`` must already be floored for truncated arithmetic (``mean_length``).
    """
    check_arithmetic(arithmetic)
    tf = tf.cast("double")
    dl = dl.cast("double")
    ratio = n_docs.cast("double") / cf.cast("double")
    if arithmetic == "truncated":
        ratio = F.floor(ratio).cast("double")
    f = F.when(tf == dl, F.lit(WHOLE_DOCUMENT_FREQUENCY)).otherwise(tf / dl)
    norm = (1.0 - f) * (1.0 - f) / (tf + 1.0)
    informative = tf * _log2_or_minus_infinity(tf * avg_length / dl * ratio)
    correction = 0.5 * F.log2(2.0 * math.pi * tf * (1.0 - f))
    return norm * (informative + correction)
