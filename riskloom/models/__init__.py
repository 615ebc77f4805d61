"""Fitting, saving and applying fraud models."""

from pyspark import cloudpickle

from riskloom.models import forest, matrices

# These two run inside tasks and travel with them, so executors need NumPy and Arrow but not this
# package.
cloudpickle.register_pickle_by_value(forest)
cloudpickle.register_pickle_by_value(matrices)
