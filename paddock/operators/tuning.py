"""Model selection helpers: a logistic estimator tuned by C, and grid scores as rows."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


class CLogisticRegression(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasTol,
                          DefaultParamsReadable, DefaultParamsWritable):
    """L2 logistic regression with an intercept, parameterised by the inverse
    strength C of a penalty on the summed log-loss.

    MLlib penalises the mean loss, so C maps to ``regParam = 1 / (C * n)`` with
    n the rows of each fit; inside cross-validation n is the fold's training
    size, which is why the conversion happens at fit time.
    """

    C = Param(Params._dummy(), "C", "inverse penalty strength on the summed loss",
              typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", C=1.0,
                 maxIter=100, tol=1e-6):
        super().__init__()
        self._setDefault(C=1.0, maxIter=100, tol=1e-6)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        n = dataset.count()
        c = self.getOrDefault(self.C)
        lr = LogisticRegression(featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
                                predictionCol=self.getPredictionCol(), regParam=1.0 / (c * n),
                                elasticNetParam=0.0, standardization=False, fitIntercept=True,
                                maxIter=self.getMaxIter(), tol=self.getTol())
        return lr.fit(dataset)
