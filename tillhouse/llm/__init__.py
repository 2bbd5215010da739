"""Operators that prepare a text corpus for training language models.

Each operator reads only the columns it specifies and returns a new DataFrame, so extra input
columns never affect the result or cause name collisions. Each has a companion job that takes
`(spark, data_dir)` and applies it to the corpus tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
