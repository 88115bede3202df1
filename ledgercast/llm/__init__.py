"""Text corpus preprocessing for LLM training: extraction, scoring, deduplication and sequence packing.

Document operators read the ``doc_id`` and ``text`` columns and share edge-case handling (see ``corpus.select_texts``).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
