"""Column functions: parsing, dates, locations and vectors."""

from hirescope.functions.dates import (
    BUSINESS_TZ,
    date_from_path,
    epoch_to_iso,
    is_iso_instant,
    iso_to_date,
    iso_to_local,
    local_wallclock,
    snapshot_date,
    snapshot_hour,
    utc_wallclock,
    week_start,
)
from hirescope.functions.location import (
    PROVINCES,
    canonical_province,
    decode_separator,
    location_parts,
    normalize_location,
    region_of,
)
from hirescope.functions.text import (
    collapse_spaces,
    is_digits,
    parse_int,
    split_hierarchy,
    split_list,
    strip_unicode,
    term_set,
)
from hirescope.functions.vectors import cosine_similarity, dot, norm

__all__ = [
    "BUSINESS_TZ",
    "PROVINCES",
    "canonical_province",
    "collapse_spaces",
    "cosine_similarity",
    "date_from_path",
    "decode_separator",
    "dot",
    "epoch_to_iso",
    "is_digits",
    "is_iso_instant",
    "iso_to_date",
    "iso_to_local",
    "local_wallclock",
    "location_parts",
    "norm",
    "normalize_location",
    "parse_int",
    "region_of",
    "snapshot_date",
    "snapshot_hour",
    "split_hierarchy",
    "split_list",
    "strip_unicode",
    "term_set",
    "utc_wallclock",
    "week_start",
]
