"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Document operators require the ``doc_id`` and ``text``
columns and follow these conventions:

- Null text is treated as empty, and input text is never truncated.
- Ids may be null or duplicated. Each input row is a separate document with its own result.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
