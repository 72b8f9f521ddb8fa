"""Model features: like labels, scaling by standard deviation, the hash split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scale_by_std(df: DataFrame, cols: list[str], out: list[str], by: list[str] | None = None) -> DataFrame:
    """Divide each column by its sample standard deviation (per ``by`` group), without centring.

    A column whose deviation is 0, or undefined for a single row, scales to 0,
    as MLlib's StandardScaler does. The deviations are one aggregate per
    group, joined back (broadcast when there is no group key).
    """
    by = list(by or [])
    stds = df.groupBy(*by).agg(*[F.stddev_samp(c).alias(f"__sd_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stds)) if not by else df.join(stds, by)
    for c, o in zip(cols, out):
        sd = F.col(f"__sd_{c}")
        joined = joined.withColumn(o, F.when(sd.isNull() | (sd == 0) | F.isnan(sd), F.lit(0.0))
                                   .otherwise(F.col(c) / sd))
    return joined.drop(*[f"__sd_{c}" for c in cols])
