"""Multiway decision trees on Spark, with data, statistics and trees represented as DataFrames."""

import sys

from pyspark import cloudpickle

from treeframe.errors import (
    InputError,
    InvalidRowsError,
    MalformedTreeError,
    SchemaError,
)
from treeframe.model import Model, fit, fit_table
from treeframe.operators.rules import GrowthRules
from treeframe.operators.schema import Schema
from treeframe.session import Limit, build_session

__all__ = [
    "GrowthRules",
    "InputError",
    "InvalidRowsError",
    "Limit",
    "MalformedTreeError",
    "Model",
    "Schema",
    "SchemaError",
    "build_session",
    "fit",
    "fit_table",
]

# Pickle the small amount of task-side Python by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
