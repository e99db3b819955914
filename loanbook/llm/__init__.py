"""Text corpus preparation for LLM training: filtering, deduplication, protection and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this package.
"""

from loanbook.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
