"""Train, save and apply the logistic regression used for match scores and unpaid risk scores."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from tallygate.scratch import materialize

MAX_EXAMPLES = 5_000_000


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into a Spark ML `features` vector."""
    return array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")


def one_hot(column: Column, num_categories: int) -> list[Column]:
    """One-hot encode the values 0 to `num_categories` - 1 as boolean columns."""
    return [column == category for category in range(num_categories)]


def train(
    examples: DataFrame,
    features: list[Column],
    label_col: str,
    path: str,
    max_examples: int = MAX_EXAMPLES,
) -> None:
    """Fit a binary classifier and save it to `path`, which must not already exist.

    Fitting makes many passes over the data, so inputs larger than `max_examples` are randomly
    downsampled to about that size. If either class is missing, the model always predicts 0.5.
    """
    train_df = materialize(
        examples.select(feature_vector(features), col(label_col).cast("double"))
    )
    train_df = train_df.toDF("features", "label")
    row_count, positive_rate = train_df.agg(count("*"), avg("label")).first()
    if positive_rate in (None, 0, 1):
        zero_vector = feature_vector(lit(0) for _ in features)
        train_df = (
            examples.sparkSession.range(2).toDF("label").select(zero_vector, "label")
        )
    sample_df = train_df.sample(max_examples / max(row_count, max_examples), seed=0)
    LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=50).fit(sample_df).save(path)


def score(df: DataFrame, features: list[Column], path: str) -> DataFrame:
    """Add a `score` column with the saved model's probability of the positive class."""
    model = LogisticRegressionModel.load(path)
    predictions = model.transform(df.select("*", feature_vector(features)))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
