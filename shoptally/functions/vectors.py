"""Native column expressions for scoring with fitted models, without ML vectors or UDFs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_combination(
    terms: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    """Return the intercept plus the weighted sum of the SQL expressions in `terms`."""
    weighted_terms = (
        f"{weight}D * ({term})" for term, weight in zip(terms, weights, strict=True)
    )
    return F.expr(" + ".join([f"{intercept}D", *weighted_terms]))


def nearest_centroid(
    features: Sequence[str], centroids: Iterable[Iterable[float]]
) -> Column:
    """Return the zero-based index of the centroid nearest to `features` by Euclidean distance."""
    distances = ", ".join(
        " + ".join(
            f"pow({feature} - {coord}D, 2)"
            for feature, coord in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )
