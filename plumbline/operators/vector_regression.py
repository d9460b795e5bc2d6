"""Linear models over a dense or sparse vector column, for thousands to millions of features.

Fitting stores a few dozen values per feature on the driver and in each task, and makes one pass
over the packed design matrix per iteration. Prediction uses a column expression.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from plumbline.functions.columns import double
from plumbline.functions.vectors import dot, vector_parts
from plumbline.operators.descent import DescentOptimizer
from plumbline.operators.design import Design
from plumbline.operators.deviance import IDENTITY, LOG, get_link_function
from plumbline.operators.regression import PREDICTION
from plumbline.operators.schema import require_columns
from plumbline.operators.stages import FittedStage, Stage

VECTOR_COLUMN = "features"


@dataclass
class VectorModel(FittedStage):
    """Fitted linear model with one weight per element of the `vector` column.

    `passes` is the number of passes the optimizer made. The weights and intercept are None if the
    training data was empty or the optimizer did not converge.
    """

    vector: str
    intercept: float | None
    weights: list[float] | None
    passes: int = 0
    link: str = IDENTITY

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.vector)
        if self.weights is None:
            return dataset.withColumn(PREDICTION, double(None))
        linear_predictor = self.intercept + dot(
            vector_parts(dataset, self.vector), self.weights
        )
        return dataset.withColumn(
            PREDICTION, exp(linear_predictor) if self.link == LOG else linear_predictor
        )


@dataclass
class VectorRegression(Stage):
    """Least squares, ridge, lasso, elastic net or Tweedie regression on a vector column.

    See `descent.DescentOptimizer` for the objective and `functions.vectors` for the supported
    `vector` column types. Rows with a null or non-finite vector or target are excluded from the
    fit. The prediction for a null or non-finite vector is null.
    """

    vector: str = VECTOR_COLUMN
    target: str = ""
    power: float = 0.0
    l2: float = 0.0
    l1: float = 0.0
    tolerance: float = DescentOptimizer.tolerance
    max_passes: int = DescentOptimizer.max_passes

    def solve(self, design: Design | None) -> VectorModel:
        """Fit on a prebuilt design matrix, which can be reused across fits."""
        link = get_link_function(self.power)
        optimizer = DescentOptimizer(
            self.power, self.l2, self.l1, self.tolerance, self.max_passes
        )
        return VectorModel(self.vector, *optimizer.fit(design), link)

    def _fit(self, dataset: DataFrame) -> VectorModel:
        require_columns(dataset, [self.vector, self.target])
        return self.solve(Design.of(dataset, self.vector, self.target))
