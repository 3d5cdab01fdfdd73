"""A news data lake on Spark: ingest, curate, explore and classify labelled articles."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its UDFs without installing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
