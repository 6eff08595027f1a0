"""Operators that prepare a text corpus for training language models.

Operators read only their required columns (``doc_id``, ``text``, ``lang``, ``source``, or ``page_id``,
``url``, ``html``) and ignore all others, regardless of name. Metric operators return the ID and the
computed metrics. Filter and transform operators preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
