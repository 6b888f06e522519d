"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Reporting operators return only their own columns, and operators that filter or repeat documents
preserve the input schema, so additional input columns may have any name.

* Quality filtering and deduplication: ``quality``, ``exact_dedup``, ``simhash``,
  ``suffix_dedup``, ``paragraph_sketch``.
* Mixing and sharding: ``mixing``, ``sharding``.
* Tokenization: ``sentence_pieces``, ``token_counts``.
* Crawl archives: ``archives``.
* ``plans`` runs the operators on a directory of tables.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
