"""Preparing review text for the rating model.

Tokens and stop words are JVM expressions (``ratewise.functions.text``);
stemming is one Arrow UDF over whole token arrays, which stems each distinct
token of a batch once.  ``TextPreparer`` wraps the same steps as an MLlib
stage so that a saved model accepts raw text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from ratewise.functions.stemmer import stem
from ratewise.functions.text import word_tokens, without_stop_words


@arrow_udf(ArrayType(StringType()))
def stem_token_arrays(tokens: pa.Array) -> pa.Array:
    """Porter2 stems of each token array, same order and length; none for a NULL array."""
    words = tokens.flatten().dictionary_encode()
    stems = pa.array([stem(word) for word in words.dictionary.to_pylist()], pa.string())
    ends = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), stems.take(words.indices))


def prepared_tokens(text: Column) -> Column:
    """Stemmed word tokens of ``text`` without stop words."""
    return stem_token_arrays(without_stop_words(word_tokens(text)))


def rating_label(rating: Column) -> Column:
    """The integer label of a star rating: truncated toward zero (4.7 -> 4)."""
    return rating.try_cast("int")


def preprocess_reviews(df: DataFrame, content: str = "content", out: str = "process") -> DataFrame:
    """Every row with ``rating`` as its integer label and ``process`` tokens."""
    prepared = df.withColumn(out, prepared_tokens(F.col(content)))
    if "rating" in df.columns:
        prepared = prepared.withColumn("rating", rating_label(F.col("rating")))
    return prepared


class TextPreparer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """MLlib stage: raw review text in, prepared tokens out.

    Saved and loaded with the model, so scoring a table that has only
    ``content`` runs the same preparation as training did.
    """

    @keyword_only
    def __init__(self, inputCol: str = "content", outputCol: str = "process"):
        super().__init__()
        self._setDefault(inputCol="content", outputCol="process")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), prepared_tokens(F.col(self.getInputCol()))
        )
