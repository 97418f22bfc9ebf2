"""Preparing text corpora for language-model training: filters, deduplication, mixing, packing and archives.

Functions of this package that run inside tasks are sent along with the job, so
executors need numpy, pandas, pyarrow and tokenizers but not the package itself.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
