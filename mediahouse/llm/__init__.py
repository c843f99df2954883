"""Preparing text for language-model training: scoring, cleaning, searching and packing."""

import sys

from pyspark import cloudpickle

# Functions of this package run on executors.  Shipping their code with the job means
# that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
