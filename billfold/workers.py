"""Make this package's functions usable in Python workers that do not have it installed."""

from pyspark import cloudpickle

import billfold


def register_pickle_by_value() -> None:
    """Serialize this package's helpers with each task function, so workers need not import them."""
    cloudpickle.register_pickle_by_value(billfold)
