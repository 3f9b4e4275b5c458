"""Operators that turn a raw text corpus into training data for language models.

*Documents* have a bigint ``doc_id`` and a ``text`` column. *Pages* have a bigint ``page_id``, a ``url`` and
an ``html`` column. Extra columns may have any name. Operators that return their input columns
pass them through unchanged, overwriting only those whose names collide with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
