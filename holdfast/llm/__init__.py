"""Text preprocessing for LLM training: extract, filter, deduplicate, redact and tokenize.

Document tables have ``doc_id`` and ``text``; page tables have ``page_id``, ``url`` and ``html``.
Operators that add columns overwrite input columns of the same name and preserve the rest.
Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import holdfast

# Pickle the library by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(holdfast)
