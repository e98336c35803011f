"""cabspark: load, unify, enrich and analyse taxi-trip records on Spark.

Monthly trip files whose columns drifted over the years are read as one
relation, enriched with zone coordinates, and summarised into passenger
trends, heat maps and density surfaces; a tagged statement log is turned
into run-time reports that compare load methods.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside Python workers (footer reads, file copies,
# downloads) are shipped with their tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
