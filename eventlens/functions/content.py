"""Parsing and classification of the free-text content logged with click events."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, instr, length, lit, substr, when

from eventlens import vocabulary as names
from eventlens.functions.events import has_event_name


@dataclass(frozen=True)
class RuleList:
    """Ordered (substring, label) rules, with a default label for text that matches no rule."""

    rules: Sequence[tuple[str, str]]
    default: str | None = None

    @property
    def labels(self) -> list[str]:
        """All possible non-null labels, sorted alphabetically."""
        return sorted({self.default, *(label for _, label in self.rules)} - {None})

    def classify(self, text: Column) -> Column:
        """Return the label of the first literal substring match, or the default. Null stays null."""
        case_expr = when(text.isNull(), lit(None).cast("string"))
        for substring, label in self.rules:
            case_expr = case_expr.when(text.contains(substring), label)
        return case_expr.otherwise(self.default)


# Rules that map home-page click content to a placement category, keyed by event name.
PLACEMENT_RULES = {
    names.BANNER_CLICK: RuleList(
        [
            ("f幣", "coin_claim"),
            ("折價券", "coupon_claim"),
            ("生活提案", "lifestyle_click"),
        ],
        default="ad_banner_click",
    ),
    names.PROMO_CLICK: RuleList([("喜好", "tag_click")], default="deal"),
    names.PRODUCT_CLICK: RuleList([("好康", "deal")], default="product_click"),
}

# Rules that map a search tag to its input method. Keyboard searches are not tagged.
SEARCH_RULES = RuleList(
    [("history", "history"), ("popular", "popular"), ("ATT", "voice")],
    default="unknown",
)
KEYBOARD = "keyboard"

# Display names of the shopping actions.
ACTION_LABELS = RuleList(
    [
        (names.ADD_TO_CART, "加入購物車"),
        (names.CHECKOUT_PROGRESS, "購物車Step2"),
        (names.PURCHASE, "完成結帳"),
        (names.SEARCH, "搜尋功能"),
        (names.VIEW_ITEM, "檢視商品"),
    ]
)

# LIKE patterns for search tag and banner content; "_" matches any single character.
SEARCH_TAG_PATTERN = "%search_use%"
BANNER_PATTERN = "%anner@%"

# Banner content has the format STORE_Banner@{TOPIC}. The app logs "null" when there is no topic.
TOPIC_PREFIX = "@{"
NO_TOPIC = "null"


def marketing_category(
    content: Column, rules: Mapping[str, RuleList] = PLACEMENT_RULES
) -> Column:
    """Return a home-page click's placement category, or null for other events or null content."""
    categories = (
        when(has_event_name(name), rule_list.classify(content))
        for name, rule_list in rules.items()
    )
    return coalesce(*categories)


def is_search_tag(content: Column) -> Column:
    """Check whether the event is a search tag, which records the next search's input method."""
    return has_event_name(names.UI_OPERATION) & content.like(SEARCH_TAG_PATTERN)


def is_banner_click(content: Column) -> Column:
    """Check whether the event is an ad banner click, excluding icons in the same banner strip."""
    return has_event_name(names.BANNER_CLICK) & content.like(BANNER_PATTERN)


def banner_topic(content: Column) -> Column:
    """Extract the text after the first "@{", dropping the last character even if it is not a brace.

    If the prefix is missing, return the content without its first and last characters.
    """
    start = instr(content, TOPIC_PREFIX) + len(TOPIC_PREFIX)
    return substr(content, start, length(content) - start)
