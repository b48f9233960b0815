"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- each input row produces one output row, including duplicate rows and rows with a null id;
- null text is treated as empty, and texts are never truncated;
- empty input produces an empty result with the usual schema;
- input columns that share a name with an output column are overwritten, and other columns have no effect.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
