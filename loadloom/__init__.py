"""Electric-vehicle charging load by place and utility, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
