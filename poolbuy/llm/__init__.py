"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. A word is a run of characters other than space,
tab, line feed, vertical tab, form feed and carriage return. Each operator reads only the columns it specifies,
so extra columns can have any name, and returns empty output for empty input. Spark strings can contain invalid
UTF-8, which is common in crawled text. Operators decode those bytes as U+FFFD, while archives preserve them.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
