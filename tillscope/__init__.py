"""Customer and sales analytics on PySpark.

``functions``  column expressions for money, dates and text
``sources``    table definitions, delimited file I/O, outputs, and model and state persistence
``operators``  reusable DataFrame transformations for any table of sales lines
``plans``      batch reports and jobs for the shop, retail, menu and churn datasets
``streaming``  the same metrics, updated incrementally with Structured Streaming
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
