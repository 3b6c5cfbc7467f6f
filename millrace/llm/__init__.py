"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``; some also need ``source``. Unless its
docstring says otherwise, null text is treated as an empty string, rows with null or duplicate IDs
get no special handling, and empty input produces empty output. Extra columns never affect the
result, and an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
