"""K-means clustering and silhouette scores over all customers.

MLlib's K-means does not support restarts, custom initial centers or per-group models, and its silhouette uses squared
distances. This implementation partitions the customers and sums per-task partial aggregates, evaluating all candidate
models in a single pass.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
