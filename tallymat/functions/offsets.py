"""Running byte offsets of the lines of one text.

The only per-text state a line needs is the byte count of the lines before it.
Spark has no prefix-sum over an array, and a window per text would shuffle
every line.  This Arrow-batched function takes the array of line widths (bytes
of the line plus its end) of each text and returns the array of starting
offsets, so only small integer arrays cross into Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.ArrayType(T.LongType()))
def prefix_offsets(widths: pd.Series) -> pd.Series:
    """For each array ``w``: ``[0, w0, w0 + w1, ...]`` without the final total."""
    out = []
    for w in widths:
        if w is None or len(w) == 0:
            out.append(np.zeros(0, dtype=np.int64))
            continue
        arr = np.asarray(w, dtype=np.int64)
        starts = np.empty(len(arr), dtype=np.int64)
        starts[0] = 0
        np.cumsum(arr[:-1], out=starts[1:])
        out.append(starts)
    return pd.Series(out)
