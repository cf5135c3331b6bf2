"""Roll-call analytics on Spark: from saved vote sheets to validated tables, reports and models."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
