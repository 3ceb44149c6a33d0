"""LLM training data preparation: filtering, deduplication, pseudonymisation, mixing and formatting.

Each operator is a module of DataFrame transformations, and ``jobs`` applies them to the corpus tables. Spark handles
partitioning, shuffles and joins; ``kernels`` contains the algorithms that each task runs on a bounded amount of data.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
