"""Operators that prepare text corpora for training language models.

Documents are DataFrames with ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``. Operators read
only the columns they name, so extra columns never collide with internal ones, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
