"""Location clean-up for the analysis table.

A location entry such as `서울 &gt; 강남구` becomes `서울시 강남구`: the HTML
entity for `>` is decoded, the hierarchy is split and stripped, the province
(first part) is mapped to its display name and the parts are joined with
single spaces. Everything is a native expression, so it runs before the
fan-out of the mart and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import split_hierarchy

# Short province names used by the search API and their display names.
PROVINCES: dict[str, str] = {
    "서울": "서울시",
    "경기": "경기도",
    "경남": "경상남도",
    "경북": "경상북도",
    "전남": "전라남도",
    "전북": "전라북도",
    "충남": "충청남도",
    "충북": "충청북도",
    "강원": "강원도",
    "제주": "제주특별자치도",
    "부산": "부산",
    "대구": "대구",
    "인천": "인천",
    "광주": "광주",
    "대전": "대전",
    "울산": "울산",
    "세종": "세종시",
}

ENCODED_SEPARATOR = "&gt;"


def province_map(mapping: Mapping[str, str] = PROVINCES) -> Column:
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.create_map(*pairs)


def canonical_province(col: Column, mapping: Mapping[str, str] = PROVINCES) -> Column:
    """Display name of a short province name; unknown names pass through."""
    return F.coalesce(F.try_element_at(province_map(mapping), col), col)


def decode_separator(col: Column) -> Column:
    """Replace every `&gt;` by `>`; no other entity is touched."""
    return F.replace(col, F.lit(ENCODED_SEPARATOR), F.lit(">"))


def location_parts(col: Column) -> Column:
    """Decoded, stripped, non-empty parts of a `province > district` entry."""
    return split_hierarchy(decode_separator(col))


def normalize_location(col: Column, mapping: Mapping[str, str] = PROVINCES) -> Column:
    """Normalise one location entry for display.

    NULL or empty gives NULL. When no part survives stripping the decoded
    entry is returned as it was. Otherwise the first part is mapped through
    the province dictionary and all parts are joined with single spaces.
    """
    decoded = decode_separator(col)
    parts = split_hierarchy(decoded)
    head = canonical_province(F.try_element_at(parts, F.lit(1)), mapping)
    joined = F.array_join(F.concat(F.array(head), F.slice(parts, 2, 1 << 30)), " ")
    return (
        F.when(col.isNull() | (col == ""), F.lit(None).cast("string"))
        .when(F.size(parts) == 0, decoded)
        .otherwise(joined)
    )


def region_of(location_name: Column) -> Column:
    """Province of a normalised location: the text before its first space."""
    return F.substring_index(location_name, " ", 1)
