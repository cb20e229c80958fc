"""Corpus preprocessing for language-model training: filtering, deduplication, tokenization, packing and sharding.

Nothing else in the library depends on this package. Each operator reads only the columns it specifies, so additional
input columns have no effect, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
