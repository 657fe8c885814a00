"""Sessionization, lifecycle staging, profiling and segmentation of paid-chat logs on Apache Spark.

A *fan* writes to a *model* (a creator account) and a *chatter* replies on its behalf. The unit of
analysis is the *pair* ``(fan_id, model_name)``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that tasks call by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
