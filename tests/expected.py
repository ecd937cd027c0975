"""Plain Python versions of text rules, written from their description."""


def dash_pairs(text):
    """Put a hyphen before the second dollar sign of each pair on a line."""
    out, opened = [], False
    for c in text:
        if c == "$":
            out.append("-$" if opened else "$")
            opened = not opened
        else:
            out.append(c)
            opened = opened and c != "\n"
    return "".join(out)


def work_mode(text):
    """(place, mode) of a card's location: an optional mode, the word "in", then the place."""
    mode = next((m for m in ("Hybrid remote", "Remote") if text.startswith(m)), None)
    rest = text[len(mode or ""):].lstrip()
    place = rest[2:].lstrip().removesuffix("\n")
    return (place, mode) if rest.startswith("in") and "\n" not in place else (text.strip(), None)
