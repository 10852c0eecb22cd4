"""Unpenalised logistic regression on Spark ML, with its coefficient table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(Intercept)"


class SeparationError(ValueError):
    """The classes are perfectly separable: the maximum-likelihood estimate does not exist."""


def logistic_pipeline(features: Sequence[str], label: str, prediction: str = "prob") -> Pipeline:
    """Assembler + unpenalised binomial GLM (logit link, IRLS)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    glm = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, maxIter=100, tol=1e-10,
                                      featuresCol="_features", labelCol=label, predictionCol=prediction)
    return Pipeline(stages=[assembler, glm])


def independent_features(rows: DataFrame, features: Sequence[str], tolerance: float = 1e-9) -> list[str]:
    """``features`` without those that are constant or a linear combination of the ones before them.

    One aggregate gives the covariances; the elimination works on that small matrix.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    found = rows.agg(*[F.covar_samp(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)]).first()
    cov = {}
    for (a, b), value in zip(pairs, found):
        cov[a, b] = cov[b, a] = value or 0.0
    left, kept = dict(cov), []
    for f in features:
        if left[f, f] > tolerance * cov[f, f]:
            kept.append(f)
            left = {(a, b): v - left[a, f] * left[f, b] / left[f, f] for (a, b), v in left.items()}
    return kept


def fit_logistic(train: DataFrame, features: Sequence[str], label: str, prediction: str = "prob") -> PipelineModel:
    """Fit the logistic pipeline; raise :class:`SeparationError` when the
    fitted probabilities reproduce the labels exactly (no finite MLE).

    Constant and linearly dependent predictors are left out of the fit.  Rows with a missing value are
    an error: leave them out, or fill them, before."""
    features = independent_features(rows=train, features=features)
    rows = train.select(*[F.coalesce(F.col(c).cast("double"), F.raise_error(F.lit(f"{c} is missing in some rows")).cast("double"))
                          .alias(c) for c in [*features, label]])
    model = logistic_pipeline(features, label, prediction).fit(rows)
    glm = model.stages[-1]
    deviance = glm.summary.deviance
    n = glm.summary.numInstances
    if n > 0 and deviance < 1e-6 * n:
        raise SeparationError("labels are perfectly separated by the predictors; no maximum-likelihood estimate")
    return model


def coefficient_table(model: PipelineModel, features: Sequence[str]) -> list[tuple]:
    """(term, estimate, std_error, statistic, p_value), intercept first.

    Standard errors come from the inverse information matrix of the IRLS fit;
    p-values are two-sided from the standard normal (binomial dispersion 1).
    A predictor that the fit left out has None in all four.
    """
    glm = model.stages[-1]
    s = glm.summary
    se = list(s.coefficientStandardErrors)
    estimates = list(glm.coefficients) + [glm.intercept]
    terms = model.stages[-2].getInputCols() + [INTERCEPT]
    rows = {}
    for term, est, err in zip(terms, estimates, se):
        z = est / err if err else float("nan")
        p = math.erfc(abs(z) / math.sqrt(2.0)) if err else float("nan")
        rows[term] = (float(est), float(err), float(z), float(p))
    return [(term, *rows.get(term, [None] * 4)) for term in [INTERCEPT, *features]]
