"""Engagement analytics and forecasting for social-media posts on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers are serialized with each task and executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
