"""Least-squares fits on several features, for every group at once.

One aggregate gives each group's means and covariances; they are all that a fit
needs, so only one short row per group is ever solved in Python, however many
observations a group has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiclime.operators.regression import OUTCOME_MODELS, valid_feature

#: Features whose correlation matrix has an eigenvalue below this depend on each other.
LEAST_EIGENVALUE = 1e-10
#: Unexplained shares of the variance below this are rounding errors.
LEAST_REST = 1e-12


def moments(df: DataFrame, features: tuple[str, ...], targets: tuple[str, ...], keys: tuple[str, ...]) -> DataFrame:
    """``keys, n, means, spreads`` per group; means and covariances are in the order of features, then targets.

    Rows with a null or NaN feature or a null target are left out.
    """
    used = [*features, *targets]
    for name in features:
        df = df.where(valid_feature(name))
    pairs = [(a, b) for a, b in combinations_with_replacement(used, 2) if a in features or a == b]
    return df.dropna(subset=list(targets)).groupBy(*keys).agg(
        F.count("*").alias("n"), F.array(*[F.avg(c).cast("double") for c in used]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("spreads"))


def solve(means: np.ndarray, within: np.ndarray, across: np.ndarray, spread: float) -> tuple[float | None, list, float, float | None]:
    """``intercept, slopes, rmse, r2`` of one target from means and covariances.

    ``within`` holds the covariances of the features, ``across`` those with the
    target, whose mean is the last of ``means``.  Where features depend on each
    other the errors are those of the best fit, which all best slopes share, and
    intercept and slopes are None.
    """
    scale = np.sqrt(np.diag(within))
    scale = np.where(scale > 0, scale, 1.0)
    values, vectors = np.linalg.eigh(within / np.outer(scale, scale))
    free = values > LEAST_EIGENVALUE
    slopes = vectors[:, free] @ ((vectors[:, free].T @ (across / scale)) / values[free]) / scale
    rest = max(spread - float(slopes @ across), 0.0)
    rest = rest if rest > LEAST_REST * spread else 0.0
    r2 = 1 - rest / spread if spread > 0 else None
    if not free.all():
        return None, [None] * len(slopes), rest ** 0.5, r2
    return float(means[-1] - slopes @ means[:-1]), slopes.tolist(), rest ** 0.5, r2


def fit_groups(df: DataFrame, features: tuple[str, ...], models: tuple[tuple[str, str], ...] = OUTCOME_MODELS,
               keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys, model_name, n, intercept, slope_<feature>..., rmse, r2``: one row per group and model.

    Ordinary least squares with an intercept.  Intercept and slopes are null
    unless they are unique; r2 is null for a constant target.
    """
    width = len(features)
    targets = tuple(target for _, target in models)
    grouped = moments(df, features, targets, keys)
    slopes = [f"slope_{name}" for name in features]
    columns = [*keys, "model_name", "n", "intercept", *slopes, "rmse", "r2"]
    names = [name for name, _ in models]

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(width)
        for frame in frames:
            out = []
            for *group, n, means, spreads in frame.itertuples(index=False, name=None):
                # Row by row: each feature with all that follow, targets included; then each target with itself.
                across, within, at = np.empty((width, len(names))), np.zeros((width, width)), 0
                for i in range(width):
                    within[i, i:] = spreads[at:at + width - i]
                    across[i] = spreads[at + width - i:at + width - i + len(names)]
                    at += width - i + len(names)
                within.T[upper] = within[upper]
                for j, name in enumerate(names):
                    own = np.append(means[:width], means[width + j])
                    intercept, found, rmse, r2 = solve(own, within, across[:, j], spreads[at + j])
                    out.append((*group, name, n, intercept, *found, rmse, r2))
            yield pd.DataFrame(out, columns=columns)

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in grouped.schema if f.name in keys]
    numbers = ", ".join(f"`{c}` double" for c in ["intercept", *slopes, "rmse", "r2"])
    fitted = grouped.where("n > 0").mapInPandas(rows, ", ".join([*kinds, "model_name string", "n bigint", numbers]))
    # Pandas writes a missing number as NaN.
    return fitted.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ["intercept", *slopes, "r2"]})
