"""Logistic regression training and scoring, with a fallback for empty or single-class data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from hearthbook.plans.lineage import columnar_checkpoint

MAX_ITERATIONS = 20
REGULARIZATION = 0.01


def fit_and_score(
    samples: DataFrame, feature_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Train on rows with a non-null boolean ``label`` and return the rest with ``score_col`` added.

    The score is the probability of the positive class. If either class is missing from the training
    data, every returned row gets the Laplace-smoothed positive rate.
    """
    samples = columnar_checkpoint(samples)
    label = col("label")
    num_labelled, num_positive = samples.agg(count(label), count_if(label)).first()
    unlabelled = samples.filter(label.isNull())
    if num_positive in (0, num_labelled):
        return unlabelled.withColumn(
            score_col, lit((num_positive + 1) / (num_labelled + 2))
        )

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    training = samples.filter(label.isNotNull()).withColumn(
        "label", label.cast("double")
    )
    model = LogisticRegression(
        maxIter=MAX_ITERATIONS,
        regParam=REGULARIZATION,
        probabilityCol="class_probabilities",
    ).fit(assembler.transform(training))
    # Clear the training summary: it references the session, which would be serialized with every
    # task. Spark cannot serialize a session in which an earlier job has used an Observation.
    model._java_obj.setSummary(samples.sparkSession._jvm.scala.Option.empty())
    scored = model.transform(assembler.transform(unlabelled))
    return scored.select(
        *samples.columns, vector_to_array("class_probabilities")[1].alias(score_col)
    )
