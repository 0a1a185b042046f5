"""Text preprocessing for LLM training: extraction, filtering, deduplication, redaction and tokenisation.

Unless documented otherwise, each operator:

- takes a DataFrame with ``doc_id`` and ``text`` and ignores all other columns, regardless of their names;
- returns one row per input row, including duplicates and null IDs, so empty input produces empty output;
- treats null text as an empty string and processes every text without truncation.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
