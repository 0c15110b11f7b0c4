"""The feature selector as an MLlib stage that is saved and loaded like any other."""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FeatureSelector(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Picks features from an array by position and fills missing ones.

    ``positions`` count from 1.  A fill value of NaN stands for none: that
    feature had no values in training and stays null where it is missing.
    """

    names = Param(Params._dummy(), "names", "names of the kept features", typeConverter=TypeConverters.toListString)
    positions = Param(Params._dummy(), "positions", "their places in the input array", typeConverter=TypeConverters.toListInt)
    fills = Param(Params._dummy(), "fills", "values for missing inputs", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, names: list[str] | None = None, positions: list[int] | None = None, fills: list[float] | None = None):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="selected")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        source = F.col(self.getInputCol())
        picked = []
        for position, fill in zip(self.getOrDefault("positions"), self.getOrDefault("fills")):
            value = F.nanvl(F.try_element_at(source, F.lit(position)), F.lit(None).cast("double"))
            picked.append(value if math.isnan(fill) else F.coalesce(value, F.lit(fill)))
        return dataset.withColumn(self.getOutputCol(), F.array(*picked))
