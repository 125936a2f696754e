"""HTML to text and HTML to tag skeleton, as chained regex expressions.

Both run inside the JVM; a page that is NULL or an error marker gives ''.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from atheneum.functions.text import WS_CLASS, col_of, utrim

# The six entities decoded by ``strip_markup``; '&amp;' goes last so that
# '&amp;lt;' decodes once, to '&lt;'.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&"))

# A quoted attribute value may hold '<' and '>'.  The repeat is possessive, so long tags don't recurse.
TAG = r"""<(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+>"""

CONTROL_CHARS = r"[\x{00}-\x{09}\x{0B}-\x{1F}\x{7F}-\x{9F}]"


def strip_markup(c: Column | str) -> Column:
    """Readable text: tags become newlines, six entities are decoded, control
    characters (newline excepted) go, blank-line runs collapse, then trim."""
    t = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), TAG, "\n")
    for ent, ch in ENTITIES:
        t = F.replace(t, F.lit(ent), F.lit(ch))
    t = F.regexp_replace(t, CONTROL_CHARS, "")
    t = F.regexp_replace(t, rf"\n{WS_CLASS}*\n", "\n\n")
    return utrim(t)


_TOKEN = TAG + "|[^<]+|<"
_TAG = r"(?s)^<\s*(/?)\s*([A-Za-z][A-Za-z0-9:_-]*).*>$"


def html_skeleton(c: Column | str, error_markers: tuple[str, ...] = ("error",), prune: bool = False) -> Column:
    """Tag skeleton with text: comments, scripts and styles removed with their
    content, attributes dropped, tag names lower-cased, and white space
    between a '>' and the next '<' removed.  Text after a removed element
    stays.  NULL or an error marker gives ''.

    With ``prune`` the elements with no text inside or directly after them
    are dropped too (``br`` kept); that step needs a tree, so it runs as a
    pandas UDF on the already stripped, much smaller skeleton."""
    if prune:
        return _prune_udf()(html_skeleton(c, error_markers))
    src = col_of(c)
    t = F.regexp_replace(src, r"(?s)<!--.*?(?:-->|\z)", "")
    t = F.regexp_replace(t, r"(?is)<script\b[^>]*>.*?(?:</script\s*>|\z)", "")
    t = F.regexp_replace(t, r"(?is)<style\b[^>]*>.*?(?:</style\s*>|\z)", "")
    tokens = F.regexp_extract_all(t, F.lit(_TOKEN), 0)

    def rebuild(tok: Column) -> Column:
        is_tag = tok.rlike(_TAG)
        name = F.lower(F.regexp_extract(tok, _TAG, 2))
        slash = F.regexp_extract(tok, _TAG, 1)
        return F.when(is_tag, F.concat(F.lit("<"), slash, name, F.lit(">"))) \
            .when(tok.rlike(r"^<[!?]"), F.lit("")) \
            .otherwise(tok)

    out = F.array_join(F.transform(tokens, rebuild), "")
    out = F.regexp_replace(out, rf">{WS_CLASS}+<", "><")
    bad = src.isNull() | utrim(src).isin(*error_markers)
    return F.when(bad, F.lit("")).otherwise(F.coalesce(out, F.lit("")))


def _prune_udf():
    @F.pandas_udf("string")
    def prune(s: pd.Series) -> pd.Series:
        return s.map(prune_empty_elements)

    return prune


VOID_TAGS = frozenset({"br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source",
                       "track", "wbr"})


def prune_empty_elements(skeleton: str | None) -> str:
    """Drop elements with no text inside them and none directly after them
    (``br`` is always kept).  Works on ``html_skeleton`` output; an element
    left open is closed where its parent ends."""
    from html.parser import HTMLParser

    if not skeleton:
        return ""

    class Node:
        __slots__ = ("tag", "children", "tail")

        def __init__(self, tag):
            self.tag, self.children, self.tail = tag, [], ""

    root = Node(None)
    stack = [root]

    class Builder(HTMLParser):
        def handle_starttag(self, tag, attrs):
            node = Node(tag)
            stack[-1].children.append(node)
            if tag not in VOID_TAGS:
                stack.append(node)

        def handle_endtag(self, tag):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    return

        def handle_data(self, data):
            stack[-1].children.append(data)

    Builder(convert_charrefs=False).feed(skeleton)

    def has_text(node) -> bool:
        return any((c.strip() if isinstance(c, str) else has_text(c)) for c in node.children)

    def render(node) -> str:
        parts = []
        kids = node.children
        for i, c in enumerate(kids):
            if isinstance(c, str):
                parts.append(c)
                continue
            after = kids[i + 1] if i + 1 < len(kids) and isinstance(kids[i + 1], str) else ""
            if c.tag != "br" and not has_text(c) and not after.strip():
                continue
            parts.append(f"<{c.tag}>" + ("" if c.tag in VOID_TAGS else render(c) + f"</{c.tag}>"))
        return "".join(parts)

    return render(root)
