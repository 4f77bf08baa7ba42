"""Operators that turn a document corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``; vectors are rows with ``vec_id`` and ``embedding``. Operators read only
the columns they specify, so other columns can have any name. Nothing else in starmart depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need starmart installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
