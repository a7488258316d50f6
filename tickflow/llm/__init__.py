"""Operators that turn a text corpus into training data for language models.

Documents have ``doc_id`` and ``text`` columns, and embeddings have ``vec_id`` and ``embedding``.
Each operator selects only the columns it needs, so extra columns cannot collide with its own.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
