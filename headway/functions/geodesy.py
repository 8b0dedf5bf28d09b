"""Geodesic distance on the WGS84 ellipsoid.

The inverse problem is solved with Vincenty's (1975) iteration, vectorised with
NumPy and exposed as an Arrow-batched pandas UDF. It agrees with other exact
methods to well under a millimetre except for nearly antipodal points, which a
transit network never has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS84 semi-major axis (metres) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)


def vincenty_inverse_m(lon1, lat1, lon2, lat2, max_iter: int = 200, tol: float = 1e-12) -> np.ndarray:
    """Ellipsoidal distance in metres between arrays of (lon, lat) points in degrees."""
    lon1 = np.asarray(lon1, dtype=np.float64)
    lat1 = np.asarray(lat1, dtype=np.float64)
    lon2 = np.asarray(lon2, dtype=np.float64)
    lat2 = np.asarray(lat2, dtype=np.float64)
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    sin_u1, cos_u1 = np.sin(u1), np.cos(u1)
    sin_u2, cos_u2 = np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    active = np.ones(lam.shape, dtype=bool)
    sin_sigma = cos_sigma = sigma = cos_sq_alpha = cos2_sigma_m = np.zeros_like(lam)
    for _ in range(max_iter):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        sin_sigma = np.sqrt((cos_u2 * sin_lam) ** 2 + (cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam) ** 2)
        cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cos_u1 * cos_u2 * sin_lam / sin_sigma)
            cos_sq_alpha = 1 - sin_alpha ** 2
            cos2_sigma_m = np.where(cos_sq_alpha == 0, 0.0, cos_sigma - 2 * sin_u1 * sin_u2 / cos_sq_alpha)
        c = f / 16 * cos_sq_alpha * (4 + f * (4 - 3 * cos_sq_alpha))
        lam_next = big_l + (1 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos2_sigma_m + c * cos_sigma * (-1 + 2 * cos2_sigma_m ** 2)))
        moved = np.abs(lam_next - lam)
        lam = np.where(active, lam_next, lam)
        active = active & (moved > tol)
        if not active.any():
            break
    u_sq = cos_sq_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    delta_sigma = big_b * sin_sigma * (cos2_sigma_m + big_b / 4 * (
        cos_sigma * (-1 + 2 * cos2_sigma_m ** 2)
        - big_b / 6 * cos2_sigma_m * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos2_sigma_m ** 2)))
    dist = b * big_a * (sigma - delta_sigma)
    return np.where(sin_sigma == 0, 0.0, dist)


@F.pandas_udf(T.DoubleType())
def _geodesic_udf(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    out = vincenty_inverse_m(lon1.to_numpy(), lat1.to_numpy(), lon2.to_numpy(), lat2.to_numpy())
    missing = (lon1.isna() | lat1.isna() | lon2.isna() | lat2.isna()).to_numpy()
    return pd.Series(np.where(missing, np.nan, out)).where(~missing, None)


def geodesic_distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """WGS84 ellipsoidal distance in metres between two (lon, lat) points."""
    return _geodesic_udf(lon1, lat1, lon2, lat2)
