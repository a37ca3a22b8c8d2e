"""Encode an HTML element's tag, attribute tokens and caption as bit flags, one per group of related terms."""

import re

# Tags and attribute/caption tokens, grouped by semantic role. Each group is one feature.
_TAG_GROUPS = (
    "article",
    "main",
    "nav menu",
    "header",
    "footer",
    "aside dialog",
    "form fieldset",
    "button label",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl li dt dd",
    "table tbody tr td th",
    "blockquote pre figure figcaption",
)
_TOKEN_GROUPS = (
    "article body content entry main post prose story text",
    "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination skip tabs toolbar",
    "banner brand hdr head header logo masthead top topbar",
    "bottom colophon contentinfo copyright foot footer ftr legal",
    "aside complementary popular rail recommended related side sidebar trending widget",
    "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored",
    "comment comments discussion disqus feedback replies reply respond responses thread",
    "form login newsletter search share sharing signup social subscribe tags",
)
TAG_BITS = {
    tag: 1 << bit for bit, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_TOKEN_BITS = {
    token: 1 << bit
    for bit, tokens in enumerate(_TOKEN_GROUPS, len(_TAG_GROUPS))
    for token in tokens.split()
}
FLAG_COUNT = len(_TAG_GROUPS) + len(_TOKEN_GROUPS)
CONTENT_MASK = TAG_BITS["article"] | TAG_BITS["main"] | _TOKEN_BITS["content"]
HEADER_MASK = TAG_BITS["header"] | _TOKEN_BITS["header"]
_BOILERPLATE_TAG_MASK = sum(
    TAG_BITS[tag] for tag in ("nav", "footer", "aside", "form", "button")
)
BOILERPLATE_MASK = (
    _BOILERPLATE_TAG_MASK
    | sum(set(_TOKEN_BITS.values())) & ~CONTENT_MASK & ~HEADER_MASK
)

# Skip lowercase letters directly after a digit, since they are part of an auto-generated name.
_TOKEN_PATTERN = re.compile("(?<![a-z0-9])[a-z]+|[A-Z][a-z]+|[A-Z]+")
# A token may be concatenated with a location prefix and a container suffix.
_COMPOUND_PATTERN = re.compile(
    f"(?:global|left|main|page|right|site|sub|top|user)??({'|'.join(sorted(_TOKEN_BITS, key=len, reverse=True))})"
    "(?:area|banner|bar|block|box|container|list|section|slot|unit|wrap|wrapper)?"
)
# Modifier classes describe an element's topic, state or style, regardless of their suffix.
_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:(?:align|border|category|has|is|margin|no|padding|rounded|tag|with|without)[-_]\S*|(?:top|bottom)-\d+)"
)
_HEADLINE_WRAPPER_PATTERN = re.compile(
    r"(article|entry|post|story)[-_]*head(?:er)?", re.IGNORECASE
)

# Common boilerplate captions. Each capture group is named after the equivalent attribute token.
_CAPTION_PATTERN = re.compile(
    r"(?:(?P<advert>advertisement|sponsored(?: content| links)?|anzeige|publicidad|publicité)"
    r"|(?P<comments>(?:\d+ |reader |user )?(?:comments|kommentare|comentarios|commentaires)"
    r"|\d+ (?:comment|replies|responses)|leave a (?:comment|reply))"
    r"|(?P<related>(?:related|popular|recent|more) (?:articles|posts|stories)|most read|you m(?:ay|ight) also like)"
    r"|(?P<share>share this(?: article| post| story)?|follow us|subscribe to our newsletter))(?: \(\d+\))?:?",
    re.IGNORECASE,
)


def tokens(names: str) -> list[str]:
    return [token.lower() for token in _TOKEN_PATTERN.findall(names)]


def name_marks(names: str) -> int:
    """Return the bit flags for the value of an attribute such as ``class``."""
    role_tokens = tokens(
        _HEADLINE_WRAPPER_PATTERN.sub(r"\1", _MODIFIER_PATTERN.sub("", names))
    )
    return sum(
        {
            _TOKEN_BITS[match[1]]
            for match in map(_COMPOUND_PATTERN.fullmatch, role_tokens)
            if match
        }
    )


def get_caption_flags(text: str) -> int:
    """Return the bit flags for text that fully matches a boilerplate caption such as "3 comments", otherwise 0."""
    caption = _CAPTION_PATTERN.fullmatch(text)
    return _TOKEN_BITS[caption.lastgroup] if caption else 0
