"""Number formatting for report lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_shortest_decimal():
    # Built inside a function so that the UDF ships by value: executors need
    # numpy and pandas, not this package.
    def shortest(x: pd.Series) -> pd.Series:
        return x.map(lambda v: None if pd.isna(v)
                     else np.format_float_positional(v, unique=True, trim="0"))

    return F.pandas_udf(shortest, T.StringType())


_shortest_decimal = _make_shortest_decimal()


def shortest_decimal_col(x: Column | str) -> Column:
    """Shortest round-trip decimal spelling of a double, with at least one
    fractional digit and no exponent: 30.0, 15.833333333333334, 0.6.

    The JVM's double-to-string conversion (before Java 19) is not always the
    shortest, and rebuilding the digits with Spark expressions costs tens of
    microseconds per value.  numpy's unique (shortest) positional rendering is
    exact, so this runs as an Arrow-batched pandas UDF.  It is applied only to
    aggregated report values (one per window and key), never to input rows.
    """
    x = F.col(x) if isinstance(x, str) else x
    return _shortest_decimal(x.cast("double"))
