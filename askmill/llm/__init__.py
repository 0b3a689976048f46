"""Operators that prepare documents, web pages and conversations for training language models.

Each operator takes DataFrames and reads only the columns listed in its docstring, so extra columns never affect
it or cause name collisions. ``jobs`` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only numpy, pyarrow, xxhash and zstandard.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
