"""Preparing text corpora for training language models.

``language_id``       which language a text is in, and whether it is in none that is known
``quality``           rule counts and a likelihood ratio against trusted documents
``passage_dedup``     removing paragraphs and passages that occurred before
``jaccard_join``      grouping documents that are near copies of each other
``decontamination``   finding benchmark items inside documents
``secret_scan``       finding and masking credentials
``personal_data``     finding and masking addresses, numbers and other identifiers
``sharding``          even shards that keep linked documents together
``packing``           token sequences of fixed length with little padding
``warc``              writing and reading Zstandard web archives
``queries``           each of these as a function of a session and a folder of tables

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
