"""Spark jobs that build item-similarity recommendations for a learning service."""

import sys

from pyspark import cloudpickle

from kinlist.settings import AlsParams, ServingRules

__all__ = ["AlsParams", "ServingRules"]
__version__ = "0.1.0"

# Serialize the NumPy kernels with their tasks so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
