"""Text corpus preprocessing for language model training: cleaning, deduplication, tokenization and packing.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator states otherwise, null text
is treated as empty, each input row produces one output row, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
