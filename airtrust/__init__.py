"""Trust-aware anomaly detection for air-quality sensor networks, on Spark.

An anomalous reading can indicate either a real pollution event or a data quality issue. This package detects both
and assigns each pollution alert a trust score based on the quality of the underlying data.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
