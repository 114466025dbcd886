"""Millrace: search, log, metric and event-stream analytics on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and stored tables, ``streaming`` incremental processing, and ``plans`` end-to-end jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
