"""Text preprocessing for LLM training: scanning, scoring, deduplication, search, formatting and mixing.

Nothing else in the library imports this package. Its operators take and return DataFrames, and ``queries`` applies
each of them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
