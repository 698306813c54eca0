"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and shard.

A corpus is a DataFrame with a string column ``text`` and, where an operator requires it, an integer
``doc_id``. Operators add their result columns and pass all other columns through unchanged; an
existing column with the same name as a result column is replaced. Every input row produces one
output row, including duplicates, and null text is treated as empty unless the operator documents
otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed. This only works
# as long as no function or class used by a task references the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
