"""Operators that turn raw documents and web pages into a training corpus.

Documents have the columns `doc_id` (an integer) and `text`. Each operator returns the input rows
with its result columns added, replacing any input columns of the same name. Null text is treated
as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
