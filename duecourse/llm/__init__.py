"""Text corpus preparation for language model training. The rest of the library does not use it."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so they are shipped with each task and executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
