"""Preparation of text corpora for language-model training, on Spark.

Quality and toxicity scoring, tokenization, deduplication, secret scanning, web archives, vector
search and sequence packing. Each operator takes a DataFrame and returns one; ``queries`` applies
them to a folder of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Spark tasks travel with the job, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
