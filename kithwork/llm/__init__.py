"""Text preprocessing for language model training: cleaning, deduplication, search and packing.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- empty input produces an empty result with the usual schema;
- other columns can have any name and are ignored, or passed through when documents are returned.
  An input column with the same name as an output column is overwritten.

Operators that compare documents follow ``corpus.deduplicate_by_key``: rows with a null id are
dropped, and rows that share an id count as one document. Classifiers score each row independently.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
