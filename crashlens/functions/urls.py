"""Cleaning and masking of the URLs that were open at the time of a crash."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import empty_to_null, strip

# Matches the scheme, domain and path, up to the first query delimiter.
_URL_PATTERN = r"\A\w+:(?://|(?=[^/]))([^/]*)[^?&=;]*"

# Placeholders for URLs and domains that could contain personally identifiable information (PII).
MASK_LOCAL_FILE = "local_file_detected_BLOCKED"
MASK_NOT_HTTP = "non_http_url_detected_BLOCKED"
MASK_USERNAME = "username_detected_BLOCKED"
MASK_INVALID_DOMAIN = "invalid_domain_detected_BLOCKED"


def cleaned_url(url: Column | str) -> Column:
    """Strip the query string and trailing slashes from a URL, returning null if it cannot be parsed."""
    return empty_to_null(
        F.rtrim(F.regexp_extract(strip(url), _URL_PATTERN, 0), F.lit("/"))
    )


def url_domain(clean_url: Column | str) -> Column:
    """Extract the domain of a cleaned URL verbatim, including any port and credentials."""
    return F.regexp_extract(clean_url, _URL_PATTERN, 1)


def domain_suffixes(domain: Column, max_labels: int) -> Column:
    """Return the suffixes of a domain with up to `max_labels` labels, e.g. c, b.c and a.b.c."""
    return F.array_distinct(
        F.array(
            *(
                F.substring_index(domain, ".", -count)
                for count in range(1, max_labels + 1)
            )
        )
    )


def masked_url(url: Column) -> Column:
    return (
        F.when(url.startswith("file"), MASK_LOCAL_FILE)
        .when(~url.rlike(r"\Ahttps?://"), MASK_NOT_HTTP)
        .when(url_domain(url).contains("@"), MASK_USERNAME)
        .otherwise(url)
    )


def mask_domain(domain: Column) -> Column:
    return (
        F.when(domain.contains("@"), MASK_USERNAME)
        .when(domain.contains("."), domain)
        .otherwise(MASK_INVALID_DOMAIN)
    )
