"""Training data preparation for language models: filtering, deduplication, scoring and mixing.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
