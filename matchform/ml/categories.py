"""A stage that one-hot encodes categorical columns of any cardinality into a single sparse vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchform.ml.base import (
    PersistableStage,
    indicator_vector,
    make_param,
    alias_with_size,
)
from matchform.operators.vocabulary import Vocabulary
from matchform.sources.files import escaped


class _HasKeyCol(HasOutputCol):
    keyCol = make_param(
        "keyCol",
        "a column of many values, by which the rows of a frequent category are spread out",
    )


class _SparseEncoderModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary.table.write.parquet(f"{path}/vocabulary")


class _SparseEncoderModelReader(DefaultParamsReader):
    def load(self, path: str) -> SparseEncoderModel:
        model = super().load(path)
        model.vocabulary = Vocabulary(
            self.sparkSession.read.parquet(escaped(f"{path}/vocabulary"))
        )
        return model


class SparseEncoderModel(PersistableStage, Model, _HasKeyCol):
    """A fitted ``SparseEncoder``. Its ``vocabulary`` is persisted as a table and never collected to the driver."""

    def __init__(
        self,
        vocabulary: Vocabulary | None = None,
        outputCol: str = "indicators",
        keyCol: str = "match_id",
    ):
        super().__init__(outputCol=outputCol, keyCol=keyCol)
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        size = self.vocabulary.n_indicators
        output_col = self.getOutputCol()
        encoded_df = self.vocabulary.encode(
            dataset, self.getOrDefault(self.keyCol), "_active"
        ).drop(output_col)
        return encoded_df.select(
            "*",
            alias_with_size(indicator_vector(col("_active"), size), output_col, size),
        ).drop("_active")

    def write(self) -> DefaultParamsWriter:
        return _SparseEncoderModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _SparseEncoderModelReader(cls)


class SparseEncoder(PersistableStage, Estimator, HasInputCols, _HasKeyCol):
    """A one-hot encoder that drops each column's smallest value. Null and unseen values are encoded as all zeros."""

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        outputCol: str = "indicators",
        keyCol: str = "match_id",
    ):
        super().__init__(inputCols=inputCols, outputCol=outputCol, keyCol=keyCol)

    def _fit(self, dataset: DataFrame) -> SparseEncoderModel:
        vocabulary = Vocabulary.fit(dataset, self.getInputCols())
        return SparseEncoderModel(
            vocabulary, self.getOutputCol(), self.getOrDefault(self.keyCol)
        )
