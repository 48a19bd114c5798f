"""Features for predicting whether the CRM will reject a permit's lead."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitloom.functions import dates
from permitloom.functions.text import blank_to_null, clean


def build_field_features() -> Column:
    """Build features from the format of validated lead fields and the length of free-text fields.

    The features describe the values as the CRM receives them and do not encode its validation
    rules: the model learns which formats and lengths are rejected.
    """
    email = clean(F.col("email"))
    phone = clean(F.col("mobile"))
    features = {
        "email at signs": F.regexp_count(email, F.lit("@")),
        "email domain": email.rlike(r"@[^@.\s]+\.[^@\s]+\z"),
        "phone digits": F.regexp_count(phone, F.lit("[0-9]")),
        "permit date": _is_iso_date(dates.permit_date(F.col("permit_date"))),
        "application date": _is_iso_date(
            dates.application_date(F.col("application_date"))
        ),
        "applicant length": _length_bucket(blank_to_null(F.col("applicant_name"))),
    }
    for column in (
        "nature",
        "site_address",
        "applicant_address",
        "permission_no",
        "dwelling_info",
    ):
        features[f"{column} length"] = _length_bucket(clean(F.col(column)))
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    )


def _is_iso_date(text: Column) -> Column:
    """Check whether the text is a valid ``yyyy-MM-dd`` date; return null for null input."""
    return F.coalesce(text.try_cast("date").cast("string"), F.lit("")) == text


def _length_bucket(text: Column) -> Column:
    """Bucket the text length at powers of two, where field length limits tend to fall."""
    return F.length(F.bin(F.length(text)))
