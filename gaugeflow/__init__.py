"""Train, serve and monitor a fault classifier for oil-well telemetry on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python functions that run inside tasks are shipped with the job.
# Executors need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
