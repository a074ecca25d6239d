"""Text and embedding preprocessing for language model training.

Every operator processes texts without truncation, returns no rows for empty input, and tolerates extra columns
regardless of their names. Each operator's docstring describes how it handles nulls, ties and duplicate rows.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
