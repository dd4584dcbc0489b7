"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with a ``text`` column, plus an integer ``doc_id`` if it compares or
looks up documents. Other columns pass through. An input column with the same name as an output
column is overwritten; no other name collisions are possible. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
