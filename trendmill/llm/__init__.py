"""Text corpus preparation for language models: filtering, deduplication, formatting and encoding.

Nothing else in the library imports this subpackage. Its code is pickled by value with the calling
tasks, so executors need its third-party dependencies but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
