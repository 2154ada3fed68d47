"""Single-pass HTML tokenizer that tolerates malformed input.

The standard library's parser raises on some declarations and takes quadratic time on unclosed
tags. In a crawl, a single such page would fail or stall the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

# As in a browser, an unterminated tag, quote or comment extends to the end of the page.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"? | '[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*? (?:--!?> | \Z) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""[\s"']?/""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{99,};?")


def tokenize_html(html: str) -> Iterator[tuple[int, str, dict[str, str]]]:
    """Yield ``START`` tags with their attributes, ``END`` tags, and decoded ``TEXT`` tokens.

    Comments, declarations and the contents of script, style and textarea elements are skipped.
    """
    html = _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield TEXT, unescape(html[pos : match.start()]), {}
        end_slash, name, raw_attrs = match.groups("")
        pos, tag = match.end(), name.lower()
        if end_slash:
            yield END, tag, {}
        elif tag:
            attrs = {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            yield START, tag, attrs
            if _SELF_CLOSING.fullmatch(raw_attrs[-2:]):
                yield END, tag, {}
            elif tag in _RAW_TEXT_END:
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
    yield TEXT, unescape(html[pos:]), {}
