"""All-pairs Pearson correlation of many aligned series, without forming pairs of rows.

Joining the series to themselves on the time key would emit every pair of
series for every time step. Instead the series are hashed into blocks of about
``block_size`` keys; each task receives the rows of one pair of blocks (each
row goes to one task per block, so the data is replicated by the number of
blocks, not by the number of keys) and computes the sums needed for every
pair at once as masked matrix products. A task holds at most two blocks of
series, bounded by the block size and the number of time steps.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTPUT_SCHEMA = "key_a STRING, key_b STRING, overlap BIGINT, correlation DOUBLE"


def _centred_correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    """Correlation of two series around their means; null if either is constant."""
    if x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float(x @ y / math.sqrt((x @ x) * (y @ y)))


def _pair_stats(pdf: pd.DataFrame, min_overlap: int) -> pd.DataFrame:
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    wide = pdf.pivot_table(index="t", columns="key", values="v", aggfunc="first")
    left_keys = sorted(pdf.loc[pdf["block"] == bi, "key"].unique())
    right_keys = sorted(pdf.loc[pdf["block"] == bj, "key"].unique())
    x = wide[left_keys].to_numpy(dtype=float)
    y = wide[right_keys].to_numpy(dtype=float)
    mx, my = ~np.isnan(x), ~np.isnan(y)
    x0, y0 = np.where(mx, x, 0.0), np.where(my, y, 0.0)
    fx, fy = mx.astype(float), my.astype(float)
    n = fx.T @ fy
    sx, sy = x0.T @ fy, fx.T @ y0
    sxx, syy = (x0 * x0).T @ fy, fx.T @ (y0 * y0)
    sxy = x0.T @ y0
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    out = []
    for a, ka in enumerate(left_keys):
        for b, kb in enumerate(right_keys):
            if (bi == bj and not ka < kb) or n[a, b] < min_overlap:
                continue
            first, second = (ka, kb) if ka < kb else (kb, ka)
            # Products leave few digits of a small variance: look at those series themselves.
            if vx[a, b] <= 1e-6 * n[a, b] * sxx[a, b] or vy[a, b] <= 1e-6 * n[a, b] * syy[a, b]:
                both = mx[:, a] & my[:, b]
                corr = _centred_correlation(x[both, a], y[both, b])
            else:
                corr = (n[a, b] * sxy[a, b] - sx[a, b] * sy[a, b]) / math.sqrt(vx[a, b] * vy[a, b])
            out.append((first, second, int(n[a, b]), corr))
    return pd.DataFrame(out, columns=["key_a", "key_b", "overlap", "correlation"])


def pairwise_correlation(
    series: DataFrame,
    key: str,
    t: str,
    value: str,
    min_overlap: int,
    block_size: int = 256,
) -> DataFrame:
    """Correlation of ``value`` between every two keys with at least ``min_overlap`` common ``t``.

    ``series`` must hold at most one row per (key, t) and no NULL values.
    Returns ``key_a < key_b``, the overlap and the correlation (NULL for a
    constant series).
    """
    rows = series.select(F.col(key).alias("key"), F.col(t).alias("t"), F.col(value).alias("v"))
    keys = rows.select("key").distinct().count()
    blocks = max(1, math.ceil(keys / block_size))
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
    fanned = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "key",
        "t",
        "v",
        "block",
        F.least("block", "other").alias("bi"),
        F.greatest("block", "other").alias("bj"),
    )
    return fanned.groupBy("bi", "bj").applyInPandas(
        lambda pdf: _pair_stats(pdf, min_overlap), OUTPUT_SCHEMA
    )
