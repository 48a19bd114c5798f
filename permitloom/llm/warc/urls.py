"""Canonicalize URLs so that those referring to the same resource compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = r"utm_\w+|fbclid|gclid|msclkid"

_ORIGIN_PATTERN = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#\s]+"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of the URL, or null if it is not absolute.

    Lowercase the scheme and host, remove the user info, default port, fragment, dot segments and
    tracking parameters, and sort the remaining parameters. Preserve anything that may identify a
    different resource: the scheme, ``www.``, path case and percent-encoding, and a trailing slash.
    """
    origin = F.regexp_replace(
        F.lower(F.regexp_substr(url, F.lit(_ORIGIN_PATTERN))),
        r"\s|(?<=//).*@|\.(?=(:\d*)?$)",
        "",
    )
    origin = F.regexp_replace(
        origin, r"^(http://.*):(?:80)?$|^(https://.*):(?:443)?$", "$1$2"
    )
    path = F.regexp_extract(url, _ORIGIN_PATTERN + r"/?([^?#]*?)\s*(?:[?#]|$)", 1)
    has_dot_segment = url.contains("/.")
    parameters = F.regexp_extract_all(
        F.regexp_extract(url, r"^[^?#]*\?([^#]*?)\s*(?:#|$)", 1),
        F.lit(rf"(?:^|&)(?!(?i:{TRACKING_PARAMETERS})=)([^&]+)"),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    resolved_path = F.when(has_dot_segment, _remove_dot_segments(path)).otherwise(path)
    return F.concat(origin, F.lit("/"), F.concat_ws("?", resolved_path, query))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(F.regexp_replace(path, r"((?:^|/)\.\.?)$", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
