"""Operators that turn a corpus of documents into training data for language models.

A documents table has the columns ``doc_id`` and ``text``. Operators project the columns they need first, so extra
columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
