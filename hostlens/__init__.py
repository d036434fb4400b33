"""hostlens: marketplace seller and live-show host analytics on Spark.

Finds the hosts who reached a top sales tier, times their lifecycle
milestones, credits orders to sellers or show hosts, and compares GMV before
and after each host's activation, all as DataFrame plans Catalyst optimizes.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Python functions that run in tasks (pandas UDFs, mapInPandas) are shipped
# with their code, so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
