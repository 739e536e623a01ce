"""Spark jobs that join aircraft positions with weather on a hexagonal grid."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
