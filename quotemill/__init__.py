"""Daily stock quotes and live price ticks on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so executors can run the NumPy helpers without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
