"""Prepare a text corpus for training: labelling, filtering, deduplication, mixing and sharding.

Operators read documents with the columns `doc_id` and `text`. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces one output row, including duplicates and rows with a null id.
- Other columns pass through. An output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
