"""Vectors that can be compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled components are held within this distance of zero, so that sums over a vector's squares fit a long.
LARGEST = 1 << 26


def usable(vector: str) -> Column:
    """Whether a vector is there, finite throughout and not zero."""
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def finite(vector: str) -> Column:
    """Whether a vector is there and finite throughout."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(number(x), F.lit(False))), F.lit(False))


def whole_numbers(vector: str, scale: int) -> Column:
    """Every component ``x`` as ``floor(scale * x)``."""
    held = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * float(scale)))
    return F.transform(vector, lambda x: F.floor(held(x)).cast("int"))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of doubles."""
    return np.array(vectors.tolist(), np.float64)
