"""Embedding text and vector expressions.

Vectors travel as bracketed text (``[0.1, -0.2, ...]``) in the CSV extracts
and as ``array<float>`` in tables. Distances are computed in double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIM = 32

# One decimal number with optional sign, fraction and exponent, with spaces around.
NUMBER = r"\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*"


def vector_text_pattern(dim: int = DIM) -> str:
    """``[`` then exactly ``dim`` numbers separated by commas, then ``]``."""
    return rf"^\s*\[{NUMBER}(?:,{NUMBER}){{{dim - 1}}}\]\s*$"


def parse_vector_text(text: Column, dim: int = DIM) -> Column:
    """Bracketed text to ``array<float>`` (nearest float per number); null when invalid.

    Invalid means anything but ``dim`` finite decimal numbers inside brackets.
    """
    body = F.regexp_replace(text, r"[\[\]\s]", "")
    values = F.transform(F.split(body, ","), lambda x: x.cast("float"))
    finite = F.forall(values, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(text.rlike(vector_text_pattern(dim)) & finite, values)


def vector_text(vec: Column) -> Column:
    """``array<float>`` to bracketed text whose numbers read back as the same floats."""
    return F.concat(F.lit("["), F.array_join(F.transform(vec, lambda x: x.cast("string")), ","),
                    F.lit("]"))


def squared_norm(vec: Column) -> Column:
    return F.aggregate(vec, F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def is_zero_vector(vec: Column) -> Column:
    return squared_norm(vec) == 0.0


def similarity_score(distance: Column) -> Column:
    """Score of a cosine distance: ``1 / (1 + distance)``, in [1/3, 1]."""
    return F.lit(1.0) / (F.lit(1.0) + distance)
