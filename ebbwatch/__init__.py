"""Customer churn analytics on Spark: profiling, modelling, explainability and churn risk reporting."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with each task. Executors then need only
# PySpark, NumPy and PyArrow, and do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
