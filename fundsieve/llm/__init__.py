"""Preprocess text corpora for language-model training.

Each operator takes a DataFrame of documents with ``doc_id`` (integer) and ``text`` columns, and
returns its rows with additional columns. Unless an operator documents otherwise:

- Null text is treated as an empty string. Very long text is processed in full, without truncation.
- Other columns pass through, whatever their names, but result columns overwrite any name clashes.
- Rows with the same id and text count as one document, and all receive the same result.
- Documents are ordered by id: a smaller id means an earlier document.
- Results are independent of row order and partitioning. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
