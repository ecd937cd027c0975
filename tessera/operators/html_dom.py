"""Per-page HTML helpers used inside Spark tasks: a tolerant tree, simple selectors and
browser-like rendered text.

This module only uses the standard library, so Spark can ship it to Python workers by
value.  It is called once per stored page from ``extract.extract_records``; all joins,
grouping and text cleaning happen in Spark afterwards.

Selectors are deliberately small: ``.class`` (any whitespace-separated class token),
``#id``, a tag name, ``tag[attr]`` (tag with that attribute) or a comma-separated list
of these.  A path of selectors means "first match, then first match inside that".
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit, urlunsplit

# Elements without content.
VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is never rendered.
HIDDEN = frozenset({"script", "style", "template", "noscript", "head", "title"})
# Elements whose edges break a line in rendered text.
BLOCK = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li
    listing main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul
    xmp""".split()
)
# A start tag of one of these closes an open paragraph.
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search
    section summary table ul li dd dt""".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements that stop the search for an open element to close implicitly.
SCOPE_FENCE = frozenset({"table", "td", "th", "caption", "button", "object", "marquee", "applet", "html", "template"})

_HTML_SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    """An element knows its children only: without links back, a page's tree is freed as soon
    as the page is done, not when Python next looks for cycles."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()


_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*;?)(=?))")


def attribute_text(raw: str) -> str:
    """Decode entities as in attributes: a name without ``;`` stays as it is written where
    ``=``, a letter or a digit follows, so ``?a=1&copy=2`` is left alone."""
    def decoded(m: re.Match) -> str:
        if m[1] is None:
            return unescape(m[0])
        return m[0] if m[2] and not m[1].endswith(";") else html5.get(m[1], "&" + m[1]) + m[2]

    return _ENTITY.sub(decoded, raw)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    # Implicit closes -------------------------------------------------------------
    def _close_nearest(self, tags: frozenset | set, fence: frozenset | set) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                del self.stack[i:]
                return
            if t in fence:
                return

    def parse_html_declaration(self, i):
        # Browsers read <![...> as a comment up to the next >.
        if not self.rawdata.startswith("<![", i):
            return super().parse_html_declaration(i)
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def handle_starttag(self, tag, attrs):
        source = self.get_starttag_text() or ""
        if "&" in source:
            found = _ATTRIBUTE.findall(source[1 + len(tag):])
            attrs = [(k.lower(), attribute_text(v[1:-1] if v[:1] in ("'", '"') and v[:1] else v)) for k, v in found]
        if tag in CLOSES_P:
            self._close_nearest({"p"}, SCOPE_FENCE)
        if tag == "li":
            self._close_nearest({"li"}, SCOPE_FENCE | {"ul", "ol"})
        elif tag in ("dd", "dt"):
            self._close_nearest({"dd", "dt"}, SCOPE_FENCE | {"dl"})
        elif tag in ("td", "th"):
            self._close_nearest({"td", "th"}, {"tr", "table"})
        elif tag == "tr":
            self._close_nearest({"tr"}, {"table"})
        elif tag == "option":
            self._close_nearest({"option"}, {"select"})
        elif tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        attr_map: dict[str, str] = {}
        for k, v in attrs:
            if k not in attr_map:
                attr_map[k] = v if v is not None else ""
        el = Element(tag, attr_map)
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash on a non-void element is ignored, as browsers do.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Element:
    """Build a tolerant element tree; unclosed and stray tags never fail."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def _matcher(selector: str):
    if "," in selector:
        alternatives = [_matcher(part.strip()) for part in selector.split(",")]
        return lambda el: any(m(el) for m in alternatives)
    if selector.endswith("]") and "[" in selector:
        tag, attr = selector[:-1].split("[", 1)
        tag = tag.lower()
        return lambda el: (not tag or el.tag == tag) and attr in el.attrs
    if selector.startswith("."):
        name = selector[1:]
        return lambda el: name in el.classes()
    if selector.startswith("#"):
        ident = selector[1:]
        return lambda el: el.attrs.get("id") == ident
    tag = selector.lower()
    return lambda el: el.tag == tag


def iter_elements(root: Element):
    """Descendant elements in document order (the root itself excluded)."""
    stack = [c for c in reversed(root.children) if isinstance(c, Element)]
    while stack:
        el = stack.pop()
        yield el
        stack.extend(c for c in reversed(el.children) if isinstance(c, Element))


def find_all(root: Element, selector: str) -> list[Element]:
    match = _matcher(selector)
    return [el for el in iter_elements(root) if match(el)]


def find_first(root: Element | None, selector: str) -> Element | None:
    if root is None:
        return None
    match = _matcher(selector)
    for el in iter_elements(root):
        if match(el):
            return el
    return None


def find_path(root: Element | None, path: tuple[str, ...] | list[str]) -> Element | None:
    node = root
    for selector in path:
        node = find_first(node, selector)
        if node is None:
            return None
    return node


_BREAK = object()


def rendered_text(el: Element | None) -> str | None:
    """Text as a reader sees it: hidden content dropped, entities decoded, a line break at
    <br> and at block edges, whitespace runs made one space, lines trimmed, empty lines
    dropped.  NULL (None) for a missing element."""
    if el is None:
        return None
    pieces: list = []
    # Iterative walk; a _BREAK pushed after a block's children marks its end edge.
    work: list = list(reversed(el.children))
    while work:
        node = work.pop()
        if node is _BREAK:
            pieces.append(_BREAK)
            continue
        if isinstance(node, str):
            pieces.append(node)
            continue
        tag = node.tag
        if tag in HIDDEN:
            continue
        if tag == "br":
            pieces.append(_BREAK)
            continue
        if tag in BLOCK:
            pieces.append(_BREAK)
            work.append(_BREAK)
        work.extend(reversed(node.children))
    lines: list[str] = []
    current: list[str] = []
    pieces.append(_BREAK)
    for piece in pieces:
        if piece is _BREAK:
            line = _HTML_SPACE.sub(" ", "".join(current)).strip(" ")
            if line:
                lines.append(line)
            current = []
        else:
            current.append(piece)
    return "\n".join(lines)


# URL resolution -----------------------------------------------------------------

_SPECIAL_PORTS = {"http": "80", "https": "443", "ws": "80", "wss": "443", "ftp": "21"}
_PATH_EXTRA = set('"#<>?`{}')
_QUERY_EXTRA = set("\"#<>'")
_FRAGMENT_EXTRA = set('"<>`')


def _pct(text: str, extra: set) -> str:
    out = []
    for ch in text:
        o = ord(ch)
        if o <= 0x20 or o >= 0x7F or ch in extra:
            out.append("".join(f"%{b:02X}" for b in ch.encode("utf-8", "surrogatepass")))
        else:
            out.append(ch)
    return "".join(out)


def _without_dots(path: str) -> str:
    """The path with its ``.`` and ``..`` segments carried out."""
    out, parts = [], path.split("/")
    for part in parts[1:]:
        plain = part.replace("%2e", ".").replace("%2E", ".")
        part = plain if plain in (".", "..") else part
        if part == "..":
            out = out[:-1]
        elif part != ".":
            out.append(part)
    return "/" + "/".join(out + [""] * (parts[-1].lower().replace("%2e", ".") in (".", "..")))


def _joined(base: str, value: str) -> str:
    """``value`` placed on the page ``base``, with empty path segments and fragments kept."""
    page = base.split("#", 1)[0]
    found = re.match(r"([A-Za-z][A-Za-z0-9+.-]*:)//([^/?]*)([^?]*)", page)
    if found is None or re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", value):
        return urljoin(base, value) if value else page
    scheme, authority, path = found.groups()
    if value[:1] in ("", "#"):
        return page + value
    if value.startswith("//"):
        return scheme + value
    if value[0] == "?":
        return f"{scheme}//{authority}{path}{value}"
    return f"{scheme}//{authority}{'' if value[0] == '/' else path.rpartition('/')[0] + '/'}{value}"


def resolve_url(base: str | None, href: str | None) -> str | None:
    """Absolute form of ``href`` against ``base`` in the way a browser's href property
    serialises it (scheme and host lower-cased, default port dropped, non-ASCII in path,
    query and fragment percent-encoded as UTF-8).  The trimmed value is returned when it
    cannot be resolved."""
    if href is None:
        return None
    value = href.strip("\x00\x01\x02\x03\x04\x05\x06\x07\x08\t\n\x0b\x0c\r\x0e\x0f\x10\x11\x12"
                       "\x13\x14\x15\x16\x17\x18\x19\x1a\x1b\x1c\x1d\x1e\x1f ")
    raw = value
    value = value.replace("\t", "").replace("\n", "").replace("\r", "")
    try:
        base_scheme = urlsplit(base or "").scheme.lower()
        if base_scheme in _SPECIAL_PORTS:
            head = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", value)
            if head is None or head.group(0)[:-1].lower() in _SPECIAL_PORTS:
                value = value.replace("\\", "/")
        joined = _joined(base or "", value)
        parts = urlsplit(joined)
        scheme = parts.scheme.lower()
        if not scheme:
            return raw
        if scheme not in _SPECIAL_PORTS:
            head, rest = joined.split(":", 1)
            return head.lower() + ":" + "".join(c if " " <= c < "\x7f" else _pct(c, set()) for c in rest)
        host = parts.hostname or ""
        if not host:
            return raw
        try:
            # the codec turns sharp s and final sigma into other letters, which are hosts of their own
            labels = [f"xn--{x.encode('punycode').decode()}" if set(x) & set("ßς") else x.encode("idna").decode() for x in host.split(".")]
            host = host.lower() if host.isascii() else ".".join(labels)
        except UnicodeError:
            return raw
        host = f"[{host}]" if ":" in host else host
        port = parts.port
        netloc = host
        userinfo = ""
        if parts.username is not None:
            userinfo = _pct(parts.username, set(':/?#[]@'))
            if parts.password:
                userinfo += ":" + _pct(parts.password, set(':/?#[]@'))
            userinfo += "@"
        if port is not None and str(port) != _SPECIAL_PORTS[scheme]:
            netloc = f"{host}:{port}"
        path = _without_dots(parts.path or "/")
        query = parts.query
        frag = parts.fragment
        out = urlunsplit((scheme, userinfo + netloc, _pct(path, _PATH_EXTRA), "", ""))
        if query or joined.find("?") >= 0 and joined.split("#", 1)[0].endswith("?"):
            out += "?" + _pct(query, _QUERY_EXTRA)
        if frag or "#" in joined and joined.endswith("#"):
            out += "#" + _pct(frag, _FRAGMENT_EXTRA)
        return out
    except ValueError:
        return raw
