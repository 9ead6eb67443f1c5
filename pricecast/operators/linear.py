"""Per-series least squares: features are built by Spark, the small solve runs per series."""
from __future__ import annotations

import numpy as np


def fit_predict(X_train: np.ndarray, y_train: np.ndarray, X_test: np.ndarray) -> np.ndarray:
    """OLS with intercept; singular systems take the minimum-norm solution (SVD least squares).

    Feature columns that are missing on every training row are dropped.
    """
    X_train, X_test = np.asarray(X_train, dtype=float), np.asarray(X_test, dtype=float)
    keep = ~np.all(np.isnan(X_train), axis=0)
    A = np.column_stack([np.ones(len(X_train)), X_train[:, keep]])
    coef, *_ = np.linalg.lstsq(A, np.asarray(y_train, dtype=float), rcond=None)
    B = np.column_stack([np.ones(len(X_test)), X_test[:, keep]])
    return B @ coef
