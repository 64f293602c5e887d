"""Corpus preparation for LLM training: filtering, deduplication, mixing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text`` column. The following rules apply to
all operators; each operator documents any additional rules.

- Words are delimited by ASCII whitespace (space, and tab through carriage return).
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual output schema.
- Operators read only the columns they specify, so other columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle the array functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
