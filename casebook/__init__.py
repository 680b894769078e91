"""Load, validate and analyse case-notification registers with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
