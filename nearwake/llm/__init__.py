"""Operators that prepare text corpora for training language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Operators that add columns
overwrite existing columns of the same name and preserve all others. Given an empty DataFrame,
every operator returns an empty DataFrame with its usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
