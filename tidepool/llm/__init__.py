"""Operators for preparing language-model training data: tokenizing, quality
scoring, extraction, de-duplication, search and sharding, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the tasks as code, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
