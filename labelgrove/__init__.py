"""Spark DataFrame operators for profiling, decision trees and logistic regression on labelled tables of any size."""

import sys

from pyspark import cloudpickle

from labelgrove.features import Features
from labelgrove.session import build_session
from labelgrove.sources.outputs import Outputs
from labelgrove.study import Dataset, Study, classify

__all__ = ["Dataset", "Features", "Outputs", "Study", "build_session", "classify"]

# Pickle the few executor-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
