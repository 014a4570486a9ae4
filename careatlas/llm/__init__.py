"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. See ``README.md`` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed. A class is serialized with everything
# its methods reference, so those methods must not depend on the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
