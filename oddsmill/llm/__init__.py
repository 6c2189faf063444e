"""Jobs that turn raw text into training data for language models. The rest of oddsmill doesn't depend on them."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
