"""Operators that turn a corpus of documents into training data for language models.

They read the `doc_id` and `text` columns. *Words* are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
