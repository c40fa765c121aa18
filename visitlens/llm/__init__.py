"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text``. Unused columns pass
through unchanged, and output columns overwrite existing columns of the same name.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
