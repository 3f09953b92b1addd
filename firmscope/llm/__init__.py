"""Text corpus preprocessing for language model training.

Row-wise operators return their input with columns added. An added column replaces
an input column of the same name, and all other columns pass through. Operators that compare rows
read only the specified columns and return one result row per input row.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
