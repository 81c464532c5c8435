"""Text corpus preparation for language model training: scanning, cleaning, deduplication, packing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
