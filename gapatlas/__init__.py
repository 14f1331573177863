"""Market coverage analytics on Spark.

A payments provider compares the outlets it serves with the unit counts that brands publish, estimates
the value of the coverage gaps from its own revenue per store, and ranks the companies that could close them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors need only
# numpy, pandas and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
