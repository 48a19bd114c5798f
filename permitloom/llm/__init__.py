"""Operators that prepare a text corpus for training a language model.

All operators follow the same contract. Those that add columns preserve every input row, including
duplicates, overwrite input columns of the same name and pass other columns through unchanged.
Empty input produces an empty result with the usual schema. Texts are always processed in full, in
size-bounded blocks, and a text that exceeds the block size gets its own block.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
