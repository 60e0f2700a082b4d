"""Operators that turn crawled pages and raw documents into training data for language models.

Each module contains one operator, a job that applies it to a folder of tables, and an equivalent
SQL query where one exists. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
