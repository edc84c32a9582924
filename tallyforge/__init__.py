"""PySpark jobs that build profiles, features, models and scores from raw tables, text and sequences."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
