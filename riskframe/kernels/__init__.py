"""NumPy arithmetic that tasks apply to one bounded batch of rows.

This package travels to the executors inside the task, so the library only has to be installed
where jobs are submitted. Its modules must therefore import nothing else from ``riskframe``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
