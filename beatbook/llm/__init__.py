"""Corpus preparation for language-model training: archives, filtering, deduplication, mixing and tokenization.

Unless documented otherwise, operators take a DataFrame of documents with ``doc_id`` and ``text`` columns.
All operators follow these conventions:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Every row is a document. Repeated rows are duplicate documents, and IDs may be null or non-unique.
- Other columns pass through, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
