"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and sharding.

The operators take DataFrames with conventional column names (`doc_id`, `text`, `source`) and read no other columns.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need their dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
