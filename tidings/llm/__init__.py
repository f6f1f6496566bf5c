"""Operators that prepare a text corpus for training: personal-data spans,
licence lookup, token counts, repeated passages, web archives, near and exact
duplicates, toxicity, benchmark leaks and source mixing.

Each module holds one operator with a general interface; ``jobs.py`` applies
them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so the executors need
# numpy, pandas and the text libraries, but no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
