"""Operators that turn raw text into training data. The rest of the library does not depend on this package.

Conventions shared by all operators:

- A word is a maximal run of characters other than ASCII whitespace (space, and tab through carriage return).
- Null text is treated as empty, and a null `doc_id` sorts last.
- Operators that add columns preserve all input rows and columns. An input column with the same name as an
  added column is overwritten; no other names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
