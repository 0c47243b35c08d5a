"""Movie recommendation and rating analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
# Helpers must import each other by name: referencing a module would serialize the entire module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
