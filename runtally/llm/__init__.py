"""Operators that turn a web crawl into training data for language models.

Each module implements one DataFrame operator, and :mod:`runtally.llm.queries` applies them to a
source's tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
