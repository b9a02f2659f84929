"""What income, school type and region are each worth in points when the other two are equal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import model as M
from strata.functions.rowwise import mean_of
from strata.operators.aggregate import exact_mean

#: The factors, each with the category that its other effects are measured from.
BASES = {M.BAND: M.LOW_INCOME, M.SCHOOL: M.PUBLIC, M.REGION: "Sudeste"}


def _fitted(cells: pa.Table) -> pa.Table:
    """Least-squares effects of one year from the count, mean and variance of each combination of categories."""
    n, mean, variance = (cells[c].to_numpy() for c in ("n", "mean", "variance"))
    labels = {factor: np.array(cells[factor].to_pylist()) for factor in BASES}
    categories = [(factor, label) for factor, own in labels.items() for label in np.unique(own).tolist()]
    free = [(factor, label) for factor, label in categories if label != BASES[factor]]
    design = np.column_stack([np.ones(len(n)), *(labels[factor] == label for factor, label in free)]).astype(float)
    effects, errors = {}, {}
    if np.linalg.matrix_rank(design) == design.shape[1]:
        effects, errors = dict.fromkeys(BASES.items(), 0.0), dict.fromkeys(BASES.items(), 0.0)
        root = np.sqrt(n)
        left, right = np.linalg.qr(root[:, None] * design)
        inverse = np.linalg.inv(right)
        centre = np.average(mean, weights=n)
        found = inverse @ (left.T @ (root * (mean - centre)))
        effects |= dict(zip(free, found[1:].tolist()))
        freedom = int(n.sum()) - design.shape[1]
        if freedom > 0:
            # Squares within equal combinations, and those of the combinations' means around the fit.
            squares = n @ (variance + (mean - centre - design @ found) ** 2)
            errors |= dict(zip(free, np.sqrt((inverse**2).sum(axis=1) * squares / freedom)[1:].tolist()))
    return pa.table(
        {
            M.YEAR: pa.array(cells[M.YEAR].to_pylist()[:1] * len(categories), pa.int64()),
            "fator": pa.array([factor for factor, _ in categories], pa.string()),
            "categoria": pa.array([label for _, label in categories], pa.string()),
            "qtd_participantes": pa.array([int(n[labels[f] == label].sum()) for f, label in categories], pa.int64()),
            "efeito": pa.array([effects.get(c) for c in categories], pa.float64()),
            "erro_padrao": pa.array([errors.get(c) for c in categories], pa.float64()),
        }
    )


def adjusted_gaps(silver: DataFrame) -> DataFrame:
    """Per exam year and category of income band, school type and region: its effect on the mean score, and standard error.

    The mean of the five scores is fitted as a constant plus one effect for
    each of the three, without interactions. Low income, public schools and the
    Southeast have effect 0. Candidates who lack one of the three are left out.
    Where a year's data can't tell the effects apart, all of its effects are
    NULL; errors are NULL if there are no more candidates than coefficients.

    Candidates are first summed up per combination of categories, so the fit of
    a year reads a few dozen rows, whatever the number of candidates.
    """
    stated = F.col(M.SCHOOL).isin(M.PUBLIC, M.PRIVATE) & (F.col(M.BAND) != M.NOT_STATED)
    cells = (
        silver.where(F.col(M.YEAR).isNotNull() & F.col(M.REGION).isNotNull() & stated)
        .select(M.YEAR, *BASES, mean_of(M.SCORES).alias("score"))
        .groupBy(M.YEAR, *BASES)
        .agg(F.count(F.lit(1)).alias("n"), exact_mean("score").alias("mean"), F.var_pop("score").alias("variance"))
    )
    schema = f"{M.YEAR} long, fator string, categoria string, qtd_participantes long, efeito double, erro_padrao double"
    return cells.groupBy(M.YEAR).applyInArrow(_fitted, schema)
