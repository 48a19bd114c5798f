"""Pseudonymise personal data (PII) with keyed, format-preserving surrogates."""

from permitloom.llm.pii.replacement import replace_personal_data, session_key

__all__ = ["replace_personal_data", "session_key"]
