"""Prepare text corpora for training language models.

Most operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and fall into two
kinds. A *report* returns one row per input row, with ``doc_id`` and the columns it computes; other
input columns are ignored. A *filter* returns input rows with all their columns, regardless of name.

Reused intermediate results are checkpointed under ``spark.checkpoint.dir``, so losing an executor
only requires rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle Python functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
