"""Operators that prepare text corpora for training language models.

``near_duplicates``  near-duplicate clustering with circulant MinHash
``line_dedup``       exact and fuzzy line deduplication with an edit-distance join
``vector_search``    exact nearest-neighbour search using segment statistics
``mixing``           weighted dataset mixing with a low-discrepancy schedule
``token_counts``     token counting with a given tokenizer
``decontamination``  benchmark contamination detection with seeded alignment
``backoff_lm``       fluency scoring with a stupid-backoff language model
``licenses``         license notice detection with fuzzy search
``secret_scan``      credential detection with rules and a conditional random field
``quality``          quality grading with ordinal regression
``queries``          predefined queries that run each operator on a directory of input tables

A documents table has an integer ``doc_id`` column and a ``text`` column. The rest of the library doesn't depend on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
