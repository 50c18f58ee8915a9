"""Detect and mask personally identifiable information (PII).

Fixed patterns detect email addresses, IP addresses, card numbers and international phone numbers. A
semi-Markov conditional random field detects entities the patterns do not cover: secrets, local phone
numbers, bank accounts, names, street addresses and more.
"""

from careloop.llm.pii.detection import (
    KINDS,
    PersonalDataModel,
    default_model,
    fit_personal_data_model,
)
from careloop.llm.pii.patterns import PATTERN_KINDS

__all__ = [
    "KINDS",
    "PATTERN_KINDS",
    "PersonalDataModel",
    "default_model",
    "fit_personal_data_model",
]
