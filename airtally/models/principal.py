"""Principal component analysis (PCA) of the six items."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.items import ITEMS, columns
from airtally.operators.correlation import pollutant_correlations


def principal_components(graded: DataFrame) -> DataFrame:
    """Compute the eigenvectors of the item correlation matrix over records with six valid readings.

    Spark aggregates the records to 15 correlations; only those are collected for the eigensolver.
    Each vector's sign is chosen so that its largest-magnitude entry is positive. Returns no rows
    if any item is constant.
    """
    num_items = len(ITEMS)
    corr_matrix = np.eye(num_items)
    for pair in pollutant_correlations(graded.dropna(subset=columns())).collect():
        a = ITEMS.index(pair["item_a"])
        b = ITEMS.index(pair["item_b"])
        corr_matrix[a, b] = corr_matrix[b, a] = (
            np.nan if pair["corr"] is None else pair["corr"]
        )

    eigenvalues, eigenvectors = np.linalg.eigh(np.nan_to_num(corr_matrix))
    largest_loadings = eigenvectors[
        np.abs(eigenvectors).round(12).argmax(axis=0), range(num_items)
    ]
    components = pa.table(
        {
            "component": np.arange(num_items, 0, -1, dtype="int32"),
            "eigenvalue": eigenvalues,
            "explained_share": eigenvalues / num_items,
            **dict(zip(columns("loading"), eigenvectors * np.sign(largest_loadings))),
        }
    ).sort_by("component")
    all_finite = bool(np.isfinite(corr_matrix).all())
    return graded.sparkSession.createDataFrame(components).filter(F.lit(all_finite))
