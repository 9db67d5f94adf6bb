"""Text preprocessing for language-model training: scoring, filtering, deduplication and encoding.

All operators take a DataFrame of documents with `doc_id` and `text` columns and follow these rules:

- Null text is treated as an empty string, and input text is never truncated.
- Reports have one row per input row, even for duplicate rows and duplicate or null ids.
- Reports ignore all other columns, and filters pass them through unchanged, regardless of name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
