"""Operators that prepare text corpora for language model training.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
each task, so executors need its third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
