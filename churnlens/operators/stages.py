"""Base classes for the library's ``pyspark.ml`` stages.

Fitted statistics are stored as plain JSON-serialisable Params, so every
stage saves and loads with ``DefaultParamsWritable`` and composes in a
``Pipeline``/``PipelineModel`` that can be written by one job and reloaded by
another session.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class _Configurable(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Params-only stage configured by keyword arguments (and constructible without any)."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def value(self, name: str):
        return self.getOrDefault(self.getParam(name))


class StageEstimator(_Configurable, Estimator):
    """An estimator whose ``fit`` runs one or a few aggregate jobs."""


class StageModel(_Configurable, Model):
    """A fitted stage whose ``transform`` is a single projection."""


class StageTransformer(_Configurable, Transformer):
    """A stateless stage."""
