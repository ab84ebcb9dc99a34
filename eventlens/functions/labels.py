"""Display labels and string formatting for reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    date_format,
    format_string,
    lit,
    regexp_replace,
    try_element_at,
    try_to_date,
    when,
)

from eventlens.functions.numbers import round_metric

SHARD_KEY_FORMAT = "yyyyMMdd"

# Display names of the home-page placement categories.
CATEGORY_LABELS = {
    "coin_claim": "領取F幣",
    "coupon_claim": "領取折價券",
    "lifestyle_click": "生活提案點擊",
    "ad_banner_click": "廣告橫幅點擊",
    "tag_click": "標籤點擊\n(個人/關企)",
    "deal": "好康/大好康",
    "product_click": "商品點擊\n(個人興趣/關企推薦)",
}

# Display names of the search input methods.
SOURCE_LABELS = {
    "history": "歷史記錄",
    "popular": "熱門搜尋",
    "voice": "語音輸入",
    "unknown": "Unknown",
    "keyboard": "鍵盤輸入",
}


def shard_key(date_col: Column | str) -> Column:
    """Format a date as a daily table suffix, e.g. 20240308."""
    return date_format(date_col, SHARD_KEY_FORMAT)


def parse_shard_key(key: Column) -> Column:
    """Parse a shard key to a date; null unless it is exactly eight digits and a valid date."""
    return when(key.rlike(r"\A(?!0000)[0-9]{8}\z"), try_to_date(key, SHARD_KEY_FORMAT))


def period_label(start: Column | str, end: Column | str) -> Column:
    """A range of days: 2024/03/01~2024/03/31."""
    start_label, end_label = (
        date_format(date_col, "yyyy/MM/dd") for date_col in (start, end)
    )
    return concat(start_label, lit("~"), end_label)


def day_label(date_col: Column | str) -> Column:
    """Format a date as unpadded month/day, e.g. 3/8. It omits the year, so do not use it as a key."""
    return date_format(date_col, "M/d")


def percent_label(percent: Column, digits: int, pad: bool = True) -> Column:
    """Format a percentage, e.g. 7.50%, or 7.5% when `pad` is false."""
    formatted = format_string(f"%.{digits}f", round_metric(percent, digits))
    if not pad:
        formatted = regexp_replace(formatted, r"(\.[0-9]+?)0+$", "$1")
    return when(percent.isNotNull(), concat(formatted, lit("%")))


def lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in a small mapping, returning null if it is missing."""
    map_col = create_map(*(lit(text) for entry in mapping.items() for text in entry))
    return try_element_at(map_col, key)
