"""Text corpus preparation for language-model training: filtering, deduplication, mixing, sharding and encoding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Those that add columns overwrite existing columns of
the same name and preserve the rest. No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code is serialised with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
