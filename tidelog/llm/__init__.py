"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns; some also use `lang`,
`source` and `n_chars`. Unless its docstring says otherwise, an operator

- treats null text as an empty string and never truncates text;
- returns one output row per input row, including duplicate rows and null ids;
- returns an empty DataFrame with the usual schema for empty input;
- ignores extra columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
