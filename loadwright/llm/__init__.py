"""Text corpus preparation for language model training.

Spark handles partitioning, shuffles and joins; within each task, NumPy and Arrow process
size-bounded batches. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
