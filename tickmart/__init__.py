"""Market-data ingestion, warehousing and analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few NumPy kernels by value so the market jobs don't need this package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
