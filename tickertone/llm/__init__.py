"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and sharding."""

import sys

from pyspark import cloudpickle

# Parts of this package run inside tasks. Pickle it by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
