"""Rating analytics on PySpark.

Loads rating logs and a movie catalogue, fits increasingly complex explainable rating predictors, and analyses their
residuals with cohort statistics, matrix factorisation, clustering and regression trees.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise the NumPy kernels with their tasks so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
