"""MLlib pipelines equivalent to the three per-set models.

Each task is an assembler -> scaler (divide by standard deviation, no
centring) -> estimator pipeline. The batched fitters in
:mod:`reelflow.operators.models` give the same models for many sets at once;
these pipelines fit a single model, and tests cross-check the two. :func:`params_from_pipeline` turns a fitted pipeline
into the parameter row the model store holds, in raw feature units.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression

FEATURES = {"like": ["userId", "movieId"], "rating": ["userId", "movieId"],
            "segment": ["userId", "movieId", "rating"]}


def pipeline_for(task: str, seed: int | None = None, k: int = 5, label: str = "label_like",
                 features: list[str] | None = None) -> Pipeline:
    """The unfitted pipeline of ``task`` ('like', 'rating' or 'segment')."""
    stages = [VectorAssembler(inputCols=features or FEATURES[task], outputCol="raw_features"),
              StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)]
    if task == "like":
        stages.append(LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                                         maxIter=200, tol=1e-12))
    elif task == "rating":
        stages.append(LinearRegression(featuresCol="features", labelCol="rating", regParam=0.0, elasticNetParam=0.0,
                                       maxIter=100, tol=1e-6))
    elif task == "segment":
        km = KMeans(featuresCol="features", predictionCol="cluster_id", k=k, maxIter=20, tol=1e-4)
        stages.append(km.setSeed(seed) if seed is not None else km)
    else:
        raise ValueError(f"unknown task {task!r}")
    return Pipeline(stages=stages)


def params_from_pipeline(task: str, model: PipelineModel) -> dict:
    """Model-store parameters (raw units) of a fitted pipeline."""
    std = [float(v) for v in model.stages[1].std.toArray()]
    est = model.stages[2]
    if task == "segment":
        return {"task": task, "features": FEATURES[task], "scale": std,
                "centers": [[float(v) for v in c] for c in est.clusterCenters()],
                "intercept": None, "coefficients": None, "constant_label": None}
    coef = [float(c) / s if s else 0.0 for c, s in zip(est.coefficients.toArray(), std)]
    return {"task": task, "features": FEATURES[task], "scale": None, "intercept": float(est.intercept),
            "coefficients": coef, "constant_label": None, "centers": None}
