"""Extract the visible text, title and links of a page in one linear pass over its markup."""

import codecs
import re
from html import unescape
from typing import NamedTuple

# Block elements start a new line of text; table cells only separate words.
BLOCK_TAGS = """address article aside blockquote br caption dd details div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr
ul""".split()
TAG_SEPARATORS = dict.fromkeys(BLOCK_TAGS, "\0") | {"td": " ", "th": " "}

# Maps each link tag to the attribute that holds its URL.
LINK_ATTRIBUTES = dict.fromkeys(["a", "area", "link"], "href") | dict.fromkeys(
    ["img", "iframe"], "src"
)

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|template)(?=[\s/>]){_TAG_BODY_PATTERN}>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)

# Used to truncate numeric character references. Eight digits are already outside the Unicode range,
# and thousands would exceed Python's limit on string-to-int conversion.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Page(NamedTuple):
    """A parsed page. `text` has one line per block; `links` holds (tag, unresolved URL) pairs."""

    text: str
    title: str | None = None
    links: tuple[tuple[str, str], ...] = ()


def decode_content(content: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset, the page's declared charset or UTF-8, in that order."""
    if content.startswith(codecs.BOM_UTF8):
        return content.decode("utf-8-sig", "replace")
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    # HTML requires the charset declaration to appear within the first 1024 bytes.
    for declaration in (content_type, content[:1024].decode("latin-1")):
        if charset_match := CHARSET_PATTERN.search(declaration):
            try:
                return content.decode(charset_match[1], "replace")
            except (LookupError, UnicodeError):
                continue
    return content.decode("utf-8", "replace")


def _unescape_html(text: str) -> str:
    return unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))


def _extract_link_url(attributes: str, url_attribute: str) -> str:
    for name, *value in ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == url_attribute:
            return _unescape_html("".join(value)).strip()
    return ""


def parse_html(html: str) -> Page:
    """Parse HTML, tolerating malformed markup. Comments, scripts and styles are ignored."""
    fragments = []
    title = None
    links = []
    position = 0
    for match in MARKUP_PATTERN.finditer(html):
        fragments.append(html[position : match.start()])
        position = match.end()
        raw_text_tag, content, tag, attributes = match.groups()
        if tag:
            tag = tag.lower()
            fragments.append(TAG_SEPARATORS.get(tag.removeprefix("/"), ""))
            if tag in LINK_ATTRIBUTES and (
                url := _extract_link_url(attributes, LINK_ATTRIBUTES[tag])
            ):
                links.append((tag, url))
        elif title is None and raw_text_tag and raw_text_tag.lower() == "title":
            title = " ".join(_unescape_html(content).split())
            fragments.append(f"\0{content}\0")
    fragments.append(html[position:])
    lines = (
        " ".join(block.split())
        for block in _unescape_html("".join(fragments)).split("\0")
    )
    return Page("\n".join(filter(None, lines)), title, tuple(links))
