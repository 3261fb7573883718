"""Operators that prepare a text corpus for language model training. Nothing else in the library depends on them."""

from pyspark import cloudpickle

import fleetledger

# Serialize the library's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(fleetledger)
