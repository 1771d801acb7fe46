"""Timetable analytics on Spark: route reports, audits, trends and network metrics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so the package
# does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
