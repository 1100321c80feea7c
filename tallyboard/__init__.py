"""Product-usage leaderboards, charts and Excel reports on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
