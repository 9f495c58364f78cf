"""Corpus preparation for language model training: search, filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors need
numpy, pyarrow, xxhash and tokenizers, but not this library or any tokenizer files.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
