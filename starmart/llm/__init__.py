"""Preparing text for language-model training: filtering, de-duplication,
mixing, formatting, archives, search and packing, each as Spark jobs.

  toxicity     weak supervision of a toxicity classifier
  lines        near-duplicate lines across documents
  jaccard      n-gram Jaccard similarity join and its groups
  mixing       mixing sources to target weights
  packing      packing documents into training sequences
  fingerprint  compact MinHash fingerprints of documents
  chat         chat template with a verified round trip
  warc         web archives of Zstandard frames
  topk         exact top-k inner-product search
  urls         host reputation and URL rules
  page_text    main text of web pages by tag-path ratios
  spelling     spelling variants one letter apart
  merkle       Merkle manifest of a dataset with a witness per document
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks are sent with the task, so
# that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
