"""Text preprocessing for LLM training: archives, extraction, filtering, deduplication and mixing.

A document table has the columns `doc_id` and `text`. Other columns may have any name: an
operator either ignores them or passes them through unchanged. Null text is treated as empty.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
