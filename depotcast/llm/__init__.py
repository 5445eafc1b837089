"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` (pages: ``page_id``, ``url``, ``html``) and
read only those columns, so other columns may have any name. Unless documented otherwise, an
operator treats null text as empty, returns one row per input row, gives identical results for
duplicate rows, accepts null and duplicate IDs, and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
