"""Forecast models, fitted on the executors with one model per series and forecast origin.

Spark builds, splits and distributes the series, stores fitted trend models as table rows and scores them with SQL
expressions. NumPy is used only for the per-series numerical routines in ``kernels``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
