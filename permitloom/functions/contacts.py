"""Clean email addresses and phone numbers for the CRM, and normalise them into match keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitloom.functions.text import clean, trim

PHONE_KEY_DIGITS = 10


def looks_like_email(text: Column) -> Column:
    """Return whether the text contains both ``@`` and ``.``."""
    return text.contains("@") & text.contains(".")


def checked_email(text: Column) -> Column:
    """Return the trimmed email address, or null if the text does not look like one."""
    return F.when(looks_like_email(text), trim(text))


def dialable_number(text: Column) -> Column:
    """Strip everything except digits and plus signs from a phone number.

    A trailing ``.0`` is an artefact of storing the number as a float, so it is removed too.
    """
    return F.regexp_replace(trim(text), r"\.0\z|[^0-9+]", "")


def mail_key(text: Column) -> Column:
    """Return the trimmed, lowercased email address as a match key, or null if it is invalid."""
    return F.lower(checked_email(text))


def phone_key(text: Column) -> Column:
    """Return the last ten digits as a match key, so that dialling prefixes are ignored.

    The key is null if the number is too short or is a placeholder of one repeated digit.
    """
    digits = F.replace(dialable_number(text), F.lit("+"))
    last_digits = F.substring(digits, -PHONE_KEY_DIGITS, PHONE_KEY_DIGITS)
    valid_key_pattern = rf"\A(?!(.)\1*\z).{{{PHONE_KEY_DIGITS}}}"
    return F.regexp_substr(last_digits, F.lit(valid_key_pattern))


def contact_keys(email: Column, phone: Column) -> Column:
    """Return the email and phone keys as an array. Only email keys have an @, so none collide."""
    return F.array(mail_key(email), phone_key(phone))


def architect_text(name: Column, address: Column, email: Column) -> Column:
    """Join the architect's cleaned details with spaces; return ``''`` if all are missing."""
    parts = F.transform(F.array(name, address, email), clean)
    return F.trim(F.array_join(parts, " ", null_replacement=""))
