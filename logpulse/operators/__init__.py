"""DataFrame -> DataFrame transforms.

Row-wise transforms (``parsing``, ``framing`` except packing) work on batch
and streaming DataFrames alike; reports and analytics are batch operators
over the request table.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
