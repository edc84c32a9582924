"""A feature hashing text encoder that runs entirely in the JVM and requires no model weights or vocabulary."""

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasNumFeatures, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tallyforge.functions.literals import quote
from tallyforge.functions.sparse import hashed_count_vector, unit
from tallyforge.functions.text import words
from tallyforge.operators.encoding import with_expressions

NUM_HASH_BUCKETS = 1 << 18


class HashingEncoder(
    Transformer,
    HasInputCol,
    HasOutputCol,
    HasNumFeatures,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Encodes each full text as a sparse, L2-normalized vector of word counts indexed by hash bucket.

    A bucket depends only on the word, so vectors from separately encoded tables and streams are comparable. Null text
    or text with no words produces an empty vector. Similarity between vectors is lexical, not semantic.
    """

    def __init__(
        self, text: str = "text", output: str = "vector", slots: int = NUM_HASH_BUCKETS
    ):
        super().__init__()
        self._set(inputCol=text, outputCol=output, numFeatures=slots)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        counts = hashed_count_vector(
            words(quote(self.getInputCol())), self.getNumFeatures()
        )
        return with_expressions(dataset, {self.getOutputCol(): unit(counts)})
