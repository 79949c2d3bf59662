"""Operators that prepare web text as training data for language models.

Functions of this package that run inside tasks travel with them, so executors need its third-party
requirements but no copy of the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
