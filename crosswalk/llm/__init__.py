"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

All operators follow the same conventions: null text is treated as empty, and a word is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return. Columns that an operator does not read never affect
it, whatever their names and even if names are duplicated. A column with the same name as an output is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
