"""Structured Streaming jobs: the checkpointed ingest and running reports.

The row-wise transforms are the batch ones (``parse_messages``,
``ingest_lines``), so a stream and a batch over the same messages give the
same rows. Each query keeps its progress in its checkpoint folder: a
restart on the same folders resumes where it stopped and never writes an
offset twice.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
