"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so task code ships with each job and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
