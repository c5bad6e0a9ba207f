"""Text corpus preprocessing for language-model training.

Unless documented otherwise, each operator takes a DataFrame with a long ``doc_id`` and a string
``text``, treats null text as empty, processes texts in full, and ignores extra columns regardless
of their names. Nothing else in gaugeflow depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
