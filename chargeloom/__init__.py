"""Hospital price files on Spark: ingestion, payer standardization and price analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package's UDFs by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
