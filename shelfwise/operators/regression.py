"""Window regressions, run per (job, class) inside ``applyInPandas``.

For one target class with ``n`` sorted panel weeks, every window ``[i, j]`` with ``i + 3 <= j <= n - 2`` is fitted
by least squares with an intercept: log demand on the log prices of all kept classes of the job. Windows are
often rank-deficient (fewer weeks than regressors), so X and y are centred and solved by SVD with a relative
cut-off: the minimum-norm slopes, the intercept excluded from the norm. A group holds at most the calendar's
weeks times the job's classes, so it is small whatever the size of the till data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def design(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weeks, y and the week x class price matrix of one target class's rows."""
    rows = group.drop_duplicates("wk").sort_values("wk")
    return rows["wk"].to_numpy(), rows["log_units"].to_numpy(dtype=float), np.vstack(rows["log_prices"]).astype(float)


def fit_windows_batched(weeks: np.ndarray, y: np.ndarray, x: np.ndarray, min_window: int, rcond: float):
    """Slopes of every window, solved in batches of equal length.

    For each length ``L`` the windows ``[i, i+L-1]`` are stacked into one ``(B, L, C)`` array, centred, and
    solved with one batched pseudo-inverse (singular values at or below ``rcond`` times each window's
    largest are zero). Returns arrays ``i``, ``j`` and ``coef`` of shape ``(W, C)`` in (i, j) order.
    """
    n = len(weeks)
    iis, jjs, coefs = [], [], []
    for length in range(min_window, n):
        starts = np.arange(0, n - length)
        if starts.size == 0:
            continue
        idx = starts[:, None] + np.arange(length)[None, :]
        xw = x[idx]
        yw = y[idx]
        xc = xw - xw.mean(axis=1, keepdims=True)
        yc = yw - yw.mean(axis=1, keepdims=True)
        coef = np.einsum("bcl,bl->bc", np.linalg.pinv(xc, rcond=rcond), yc)
        iis.append(starts)
        jjs.append(starts + length - 1)
        coefs.append(coef)
    if not iis:
        return np.empty(0, int), np.empty(0, int), np.empty((0, x.shape[1]))
    i, j, c = np.concatenate(iis), np.concatenate(jjs), np.concatenate(coefs)
    order = np.lexsort((j, i))
    return i[order], j[order], c[order]


def all_windows(key, group: pd.DataFrame, min_window: int, rcond: float) -> pd.DataFrame:
    i, j, coef = fit_windows_batched(*design(group), min_window, rcond)
    return _with_key(pd.DataFrame({"i": i.astype(np.int32), "j": j.astype(np.int32), "coefficients": pd.Series(list(coef), dtype=object)}), key)


def best_window(key, group: pd.DataFrame, min_window: int, rcond: float, digits: int) -> pd.DataFrame:
    """The window with the most negative own coefficient and all of its coefficients; no rows when none is negative.

    Coefficients are rounded to compare them, with ties to the smallest i, then j, and returned as fitted.
    """
    weeks, y, x = design(group)
    i, j, coef = fit_windows_batched(weeks, y, x, min_window, rcond)
    own = coef[:, group["own"].iloc[0]]
    rounded = np.round(own, digits)
    # rows are in (i, j) order, so the first minimum is the smallest (i, j) among ties
    best = [int(np.argmin(rounded))] if (rounded < 0).any() else []
    out = pd.DataFrame({"i": i[best], "j": j[best], "start_wk": weeks[i[best]], "end_wk": weeks[j[best]],
                        "own": own[best], "coefficients": pd.Series(list(coef[best]), dtype=object)})
    return _with_key(out, key)


def _with_key(out: pd.DataFrame, key) -> pd.DataFrame:
    names = ["store_a", "soar_no", "div_group", "season", "class_1"]
    for n, v in zip(names, key):
        out.insert(names.index(n), n, v)
    return out
