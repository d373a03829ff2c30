"""Logistic regression classifier shared by the churn, purchase and cancellation models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from shoplake.functions.rows import single_row
from shoplake.joblog import Metrics, collect_metrics, log_metrics
from shoplake.operators.joins import union_all
from shoplake.scratch import materialize

# L2 regularisation strength, expressed as a number of examples so that its effect shrinks as the training set grows.
_PRIOR_STRENGTH = 20.0


@dataclass(frozen=True)
class Classifier:
    """Predicts the boolean column ``label`` as a probability in the column ``score``.

    Categorical features are hashed, so null and unseen values are scored like any other and no vocabulary is built.
    ``hash_slots`` (at most 4,096) should be well above their cardinality; training cost grows quadratically with it.
    Numeric features should be on roughly unit scale; nulls are treated as 0.
    """

    label: str
    score: str
    numbers: Sequence[str] = ()
    categories: Sequence[str] = ()
    hash_slots: int = 512

    def train(self, examples: DataFrame, model_path: str) -> None:
        """Fit the model and save it at ``model_path``, which must not exist yet.

        Training uses exactly the same feature values as scoring. Examples with identical features are aggregated into
        one weighted row.
        """
        weighted_df = examples.groupBy(*self.categories, *self.numbers).agg(
            count("*").cast("double").alias("weight"),
            avg(col(self.label).cast("double")).alias("label"),
        )
        # Laplace smoothing (one pseudo-example per class) keeps the fit finite when only one class is present.
        prior = single_row(examples.sparkSession, weight=2.0, label=0.5)
        weighted_df = materialize(union_all([weighted_df, prior]))
        reg_param = (
            _PRIOR_STRENGTH
            / collect_metrics(weighted_df, examples=F.sum("weight"))["examples"]
        )
        hasher = FeatureHasher(
            inputCols=[*self.numbers, *self.categories],
            outputCol="features",
            numFeatures=self.hash_slots,
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            regParam=reg_param,
            predictionCol=self.score,
        )
        Pipeline(stages=[hasher, regression]).fit(weighted_df).save(model_path)

    def predict(self, df: DataFrame, model_path: str) -> DataFrame:
        """Add the saved model's score, rounded to remove floating-point noise from summation order in training."""
        scored = PipelineModel.load(model_path).transform(df).drop("features")
        return scored.withColumn(self.score, F.round(self.score, 9))

    def assess(self, scored: DataFrame) -> Metrics:
        """Log and return class counts and the area under the ROC curve, which is ``None`` unless both classes occur."""
        class_counts = collect_metrics(
            scored, positives=count_if(self.label), negatives=count_if(~col(self.label))
        )
        auc = None
        if all(class_counts.values()):
            labelled = scored.select(
                self.score, col(self.label).cast("double").alias("label")
            )
            auc = BinaryClassificationEvaluator(rawPredictionCol=self.score).evaluate(
                labelled
            )
        return log_metrics(self.score, **class_counts, area_under_roc=auc)

    def backtest(
        self, examples: DataFrame, test_df: DataFrame, key: str, model_path: str
    ) -> DataFrame:
        """Train on ``examples``, score ``test_df`` with the saved model and log the evaluation metrics."""
        self.train(examples, model_path)
        scored = materialize(
            self.predict(test_df, model_path).select(key, self.score, self.label)
        )
        self.assess(scored)
        return scored
