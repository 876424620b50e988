"""Text corpus preprocessing for language model training.

Operators take documents with an integer ``doc_id`` and a ``text``, or pages with a ``page_id``, a
``url`` and ``html``. Unless documented otherwise:

* Words are delimited by ASCII whitespace, and null text is treated as an empty string.
* Each row is a separate document, even if its id is null or duplicated. Null ids sort last.
* Texts are processed in full, without truncation.
* Extra columns, regardless of name, are ignored by reports and passed through by filters.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
