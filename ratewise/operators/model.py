"""The rating model: hashed term counts and multinomial logistic regression.

Recipes are unfitted MLlib ``Pipeline`` objects; fitting, scoring, saving and
loading are MLlib's own distributed implementations.  Hashing keeps features
sparse (262,144 buckets by default) and needs no vocabulary.  The classifier
gets only those buckets that differ between training rows: the others would
have a coefficient of zero, but still take up room in every vector of the
optimizer.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer, VarianceThresholdSelector, VectorSlicer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.prepare import TextPreparer

# Buckets of hashed terms, MLlib's default.
DEFAULT_NUM_FEATURES = 1 << 18

# Columns that fitting and scoring add and that exports leave out.
WORKING_COLUMNS = ("word", "hashed", "features", "rawPrediction", "probability", "process")

# Training effort of the rating model.
MAX_ITER = 10
REG_PARAM = 0.01
# Levels at which tasks add up gradients before the driver gets them: with more
# levels, the number of vectors it gets grows less with that of partitions.
AGGREGATION_DEPTH = 3


class VaryingBuckets(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """MLlib stage: ``features`` from those ``hashed`` buckets that differ between training rows."""

    def _fit(self, dataset: DataFrame) -> Transformer:
        selector = VarianceThresholdSelector(featuresCol="hashed", outputCol="features").fit(dataset)
        # Where all rows have the same terms, one bucket stands for them, as the classifier needs a feature.
        return selector if selector.selectedFeatures else VectorSlicer(inputCol="hashed", outputCol="features", indices=[0])


def _classifier(label: str = "rating", reg_param: float = REG_PARAM) -> LogisticRegression:
    return LogisticRegression(maxIter=MAX_ITER, regParam=reg_param, labelCol=label, aggregationDepth=AGGREGATION_DEPTH)


def rating_recipe(
    num_features: int = DEFAULT_NUM_FEATURES, label: str = "rating", raw_text: bool = False, reg_param: float = REG_PARAM
) -> Pipeline:
    """Hashed counts of prepared tokens, then logistic regression on ``label``.

    With ``raw_text`` the recipe starts with ``TextPreparer``, so it takes a
    table that has only ``content``.
    """
    hashing = HashingTF(inputCol="process", outputCol="hashed", numFeatures=num_features)
    stages = [hashing, VaryingBuckets(), _classifier(label, reg_param)]
    if raw_text:
        stages.insert(0, TextPreparer(inputCol="content", outputCol="process"))
    return Pipeline(stages=stages)


def baseline_recipe(num_features: int = DEFAULT_NUM_FEATURES, label: str = "rating") -> Pipeline:
    """The older model: white-space tokens of raw text, hashed, then the same classifier."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol="content", outputCol="word"),
            HashingTF(inputCol="word", outputCol="hashed", numFeatures=num_features),
            VaryingBuckets(),
            _classifier(label),
        ]
    )


def whitespace_tokenize(df: DataFrame, content: str = "content", out: str = "words") -> DataFrame:
    """The older model's tokens: MLlib's ``Tokenizer`` (lower-case, split on \\s)."""
    safe = df.withColumn("_text", F.coalesce(F.col(content), F.lit("")))
    return Tokenizer(inputCol="_text", outputCol=out).transform(safe).drop("_text")


def hashed_term_counts(df: DataFrame, tokens: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``df`` with the sorted HashingTF ``buckets`` of a token list and their term ``counts``."""
    hashed = HashingTF(inputCol=tokens, outputCol="_hashed", numFeatures=num_features).transform(df)
    vector = F.unwrap_udt("_hashed")
    return hashed.withColumns({"buckets": vector["indices"], "counts": vector["values"]}).drop("_hashed")


def train(recipe: Pipeline, train_rows: DataFrame) -> PipelineModel:
    return recipe.fit(train_rows)


def predict_ratings(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with an integer ``prediction``, working columns dropped."""
    scored = model.transform(df).withColumn("prediction", F.col("prediction").cast("int"))
    return scored.drop(*[c for c in WORKING_COLUMNS if c in scored.columns])


def n_classes(model: PipelineModel) -> int:
    return int(model.stages[-1].numClasses)


def n_features(model: PipelineModel) -> int:
    """Buckets that terms are hashed to."""
    return next(stage.getNumFeatures() for stage in model.stages if isinstance(stage, HashingTF))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def save_recipe(recipe: Pipeline, path: str) -> str:
    recipe.write().overwrite().save(path)
    return path


def load_recipe(path: str) -> Pipeline:
    return Pipeline.load(path)
