"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Documents are passed as a DataFrame with the columns `doc_id` (integer) and `text`. Other columns are ignored
regardless of name, and filters pass them through unchanged. Empty input produces empty output.
Operators may scan the input more than once, so pass a materialized table rather than an expensive plan.

Data may be skewed, with one key holding a third of the rows. Per-key aggregates are materialized before being joined
back, because AQE's skew join optimization only applies to a join of two plain shuffles, not one fed by an aggregate.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
