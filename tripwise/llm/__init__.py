"""Operators that turn a text corpus into training data for language models.

Nothing else in tripwise imports this package. Its operators share these conventions:

* Documents have ``doc_id`` and ``text`` columns. Null text is treated as an empty string.
* The output has one row per input row, including duplicate rows and rows with null ids.
* The ``document`` output column, when present, holds the original input row as a struct. Extra
  input columns therefore never collide with output columns, and ``select("document.*")`` restores them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
