"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, redact and tokenize.

A *documents* DataFrame has an integer ``doc_id`` and a ``text`` column. Operators select only the columns they
need, so extra columns never cause name collisions. See README.md in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
