"""Score rows with a distributed logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

MAX_ITERATIONS = 20


def logistic_scores(
    train_df: DataFrame, df: DataFrame, regularization: float
) -> DataFrame:
    """Fit a model and replace the ``features`` vector of ``df`` with a ``score`` from 0 to 1.

    ``train_df`` must have ``features``, a boolean ``label`` and a ``weight``. It is scanned more
    than once, so it should be cheap to read. If it has fewer than two classes, no model is fitted
    and every row gets the smoothed positive rate.
    """
    class_weights = dict(train_df.groupBy("label").sum("weight").collect())
    if len(class_weights) < 2:
        base_rate = (class_weights.get(True, 0) + 1) / (sum(class_weights.values()) + 2)
        return df.drop("features").withColumn("score", lit(base_rate))
    estimator = LogisticRegression(
        weightCol="weight", regParam=regularization, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(train_df.withColumn("label", col("label").cast("double")))
    score = vector_to_array(col("probability"))[1]
    return (
        model.transform(df).select(*df.columns, score.alias("score")).drop("features")
    )
