"""Text preprocessing for LLM training: filtering, deduplication, PII redaction and data mixing.

Document operators read ``doc_id`` and ``text``. All other columns are left unchanged, regardless
of their names, unless the operator's documentation says otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
