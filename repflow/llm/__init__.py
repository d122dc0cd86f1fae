"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a general function over DataFrames and a
job taking ``(spark, data_dir)`` that applies it to the exported tables:

  pieces         SentencePiece encoding and decoding
  quality        document quality scores from boosted trees
  syncmers       document fingerprints that survive edits
  packing        packing token sequences into training windows
  rules          quality rules with a bounded false-rejection rate
  extraction     main text of web pages
  maxent         language-model scores
  private_data   personal data found by shape and by context
  near_duplicates  classes of near-duplicate documents
  repeats        removal of passages that occur more than once
  manifest       hash trees over a dataset, and proofs for single rows
  id_files       token ids in compact, indexed files
  spelling       words that differ by one character, and their usual form
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions with each task, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
