"""Multilingual TF-IDF and topic modelling on Apache Spark.

Pipeline stages exchange five kinds of DataFrame:

========== ================================================= =============================
corpus     ``doc_id, lang, text``                            one row per document
documents  ``doc_id, lang, terms``                           tokenized, stop words removed
counts     ``doc_id, term, tf``                              one row per document and term
vectors    ``doc_id, vocabulary_size, indices, weights``     one sparse vector per row
model      ``term, term_index, topic_weights``               one row per term
========== ================================================= =============================
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
