"""Replacing personal data with keyed surrogates, by built-in functions only.

Email addresses, phone numbers, IP and MAC addresses, payment cards, IBANs, US social security numbers, keys and
secrets, street addresses and people's names are replaced with values of the same kind and format. Throughout
the corpus, one entity gets one surrogate, no two entities share one, and none is a value found in the corpus.
"""

from stagebook.llm.pii.detection import find_mentions
from stagebook.llm.pii.replacement import replace_personal_data
from stagebook.llm.pii.surrogates import assign_surrogates

__all__ = ["assign_surrogates", "find_mentions", "replace_personal_data"]
