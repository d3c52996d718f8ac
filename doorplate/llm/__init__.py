"""Operators that prepare a text corpus for training a language model.

They take DataFrames with ``doc_id`` and ``text`` columns. Their Python helpers are pickled by
value, so only the third-party libraries need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
