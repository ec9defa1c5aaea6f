"""skewlens: site viewing similarity and playtime prediction on Spark.

The package turns per-site title playtime into share distributions, compares
every pair of sites within a (country, day) snapshot by skew and KL
divergence, ranks and clusters sites by those measures, and prepares features
for a dense regression network that is trained and scored on Spark.

Every operator takes and returns DataFrames, so no input has to fit on one
machine.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside tasks (Arrow batch maps, grouped pandas steps) are
# shipped with the task by value, so executors need no installed copy of the
# package; shipping it with --py-files works as well.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
