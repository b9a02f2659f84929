"""Operators that prepare web text for training language models.

Their functions travel to the executors with their code, so this package need
only be importable where the session is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
