"""Operators that prepare a text corpus for language model training.

Text operators read the ``doc_id`` (integer) and ``text`` columns and ignore all others. A
*word* is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
