"""HTML tree, selectors, rendered text and URL resolution, plus a render-then-extract
round trip of job cards and detail panes through Spark."""

import gc
import html as htmllib
import random

import pyarrow as pa
import pytest

from expected import work_mode
from tessera.operators import extract, html_dom
from tessera.plans import postings


def text_of(markup, selector):
    return html_dom.rendered_text(html_dom.find_first(html_dom.parse(markup), selector))


def test_rendered_text_rules():
    markup = ('<div id="x"> Café &amp; <b>bar</b><br>line  two<script>no</script><!-- <p>no</p> -->'
              '<style>p{}</style><ul><li> a </li><li>b</li></ul>tail</div>')
    assert text_of(markup, "#x") == "Café & bar\nline two\na\nb\ntail"


def test_inline_children_join_without_spaces():
    markup = '<span class="css-qvloho x"><span class="css-10pe3me">Posted</span>Posted 3 days ago</span>'
    assert text_of(markup, ".css-qvloho") == "PostedPosted 3 days ago"
    assert text_of(markup, ".css-10pe3me") == "Posted"


def test_missing_and_empty_elements():
    assert text_of("<div></div>", ".nope") is None
    assert text_of('<div class="e"></div>', ".e") == ""


def test_decoys_in_scripts_and_comments_are_ignored():
    markup = ('<script>var s = "<div class=\\"job_seen_beacon\\">x</div>";</script>'
              '<!-- <div class="job_seen_beacon">stale</div> --><div class="job_seen_beacon">real</div>')
    found = html_dom.find_all(html_dom.parse(markup), ".job_seen_beacon")
    assert [html_dom.rendered_text(e) for e in found] == ["real"]


def test_unclosed_tags_and_implicit_closes():
    root = html_dom.parse("<ul><li>one<li>two</ul><p>a<p>b<div>c</span>d</div>")
    assert [html_dom.rendered_text(e) for e in html_dom.find_all(root, "li")] == ["one", "two"]
    assert [html_dom.rendered_text(e) for e in html_dom.find_all(root, "p")] == ["a", "b"]
    assert text_of("<div id=r><p>a<p>b<div>c</span>d</div></div>", "#r") == "a\nb\ncd"


def test_class_selector_matches_any_token():
    root = html_dom.parse('<div class="a  jobTitle\tb">t</div><div class="jobTitleX">no</div>')
    assert len(html_dom.find_all(root, ".jobTitle")) == 1


@pytest.mark.parametrize("base,href,expected", [
    ("https://jobs.example.test/jobs?q=x", "/rc/clk?jk=1&fccid=2", "https://jobs.example.test/rc/clk?jk=1&fccid=2"),
    ("https://a.example/dir/page", "other", "https://a.example/dir/other"),
    ("https://a.example/dir/page", "../up", "https://a.example/up"),
    ("https://a.example/", " /sp ace ", "https://a.example/sp%20ace"),
    ("https://a.example/", "/é?q=ü#frag ment", "https://a.example/%C3%A9?q=%C3%BC#frag%20ment"),
    ("https://a.example/x", "//B.Example:443/p", "https://b.example/p"),
    ("http://a.example/x", "HTTP://a.example:8080", "http://a.example:8080/"),
    ("https://a.example/x", "mailto:me@example.test", "mailto:me@example.test"),
    ("https://a.example/x", "\\\\b.example\\p", "https://b.example/p"),
    ("https://a.example/x?q=1#f", "#", "https://a.example/x?q=1#"),
    ("https://a.example/x//y", "z", "https://a.example/x//z"),
    ("https://a.example/x/y", "%2e%2e/c", "https://a.example/c"),
    ("https://a.example/x?u=/a/b", "z?k=a/../b#c", "https://a.example/z?k=a/../b#c"),
    ("https://a.example/x", "https://straße.example/", "https://xn--strae-oqa.example/"),
    ("https://a.example/x/y?p", "", "https://a.example/x/y?p"),
])
def test_resolve_url(base, href, expected):
    assert html_dom.resolve_url(base, href) == expected


# Render rows into pages, extract them again --------------------------------------

def esc(s):
    return htmllib.escape(s, quote=True).replace("\n", "<br>")


def render_card(c):
    parts = ['<li><div class="cardOutline job_seen_beacon"><table><tr><td>']
    parts.append(f'<h2 class="jobTitle css-1"><a id="{c["job_id"]}" href="{esc(c["href"])}">'
                 f'<span>{esc(c["title"])}</span></a></h2>')
    if c["company"] is not None:
        parts.append(f'<span class="css-63koeb e1">{esc(c["company"])}</span>')
    parts.append(f'<div class="css-1p0sjhy e1">{esc(c["location"])}</div>')
    parts.append('</td></tr></table></div></li>')
    return "".join(parts)


def render_page(cards, age_label, age_text):
    # Invented markup for the test: decoy cards in a script, a comment and a sponsored
    # block outside the result list.
    decoy = '<div class="job_seen_beacon"><h2 class="jobTitle"><a id="job_decoy" href="/x">Decoy</a></h2></div>'
    head = f'<html><head><script>var d = \'{decoy}\';</script></head><body><!-- {decoy} -->'
    age = (f'<span class="css-qvloho e"><span class="css-10pe3me e">{esc(age_label)}</span>{esc(age_text)}</span>'
           if age_label is not None else "")
    body = f'<div class="sponsored">{decoy}</div><div id="mosaic-jobResults"><ul>'
    first = render_card(cards[0]) if cards else ""
    rest = "".join(render_card(c) for c in cards[1:])
    return head + body + first + f"<li>{age}</li>" + rest + "</ul></div></body></html>"


def invented_cards(rng, page_id, n):
    words = ["Data", "Analyst", "Café", "R&D", "<Lead>", 'Say "hi"', "Ingénieur"]
    locations = ["Hybrid remote in Toronto, ON", "Remote in Ajax, ON", "Remote", "Toronto, ON",
                 "Oakmere, QC\n+2 locations", "innisfil, ON", "Hybrid work in Ajax"]
    cards = []
    for pos in range(n):
        jid = f"job_{page_id:08x}{pos:08x}"
        cards.append(dict(job_id=jid, href=f"/rc/clk?jk={jid[4:]}&vjs=3",
                          title=" ".join(rng.sample(words, 2)),
                          company=None if rng.random() < 0.2 else rng.choice(words) + " & Frères",
                          location=rng.choice(locations)))
    return cards


def test_cards_round_trip(spark):
    rng = random.Random(7)
    pages, expected = [], []
    for page_id in range(40):
        cards = invented_cards(rng, page_id, rng.randint(0, 15))
        label, age = rng.choice([("Posted", "Posted 3 days ago"), ("Employer", "Active 30+ days ago"), (None, None)])
        url = f"https://jobs.example.test/jobs?q=x&start={10 * page_id}"
        pages.append((page_id, 1, url, render_page(cards, label, age), None))
        for pos, c in enumerate(cards):
            post = None if label is None else (label + age).replace(label, "").replace("ago", "").strip()
            loc = c["location"]
            place, mode = work_mode(loc)
            expected.append((page_id, pos, c["title"], "https://jobs.example.test" + c["href"], c["job_id"],
                             c["company"], loc, place, mode, post))
    df = spark.createDataFrame(pages, "page_id bigint, search_id bigint, url string, html string, fetched_at timestamp_ntz")
    rows = postings.listing_rows(df, keep=("page_id",)).collect()
    cards = {(r.page_id, r.card_pos): r for r in postings.extract_cards(df).collect()}
    got = [(r.page_id, r.card_pos, r.job_title, r.job_url, r.job_id, r.company_name,
            cards[(r.page_id, r.card_pos)].location_text, r.job_location, r.work_mode, r.job_post_date) for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_detail_round_trip(spark):
    rng = random.Random(11)
    rows, expected = [], []
    for i in range(60):
        salary = rng.choice([None, "$20 - $25 an hour", "$50,000–$60,000 a year"])
        jtype = rng.choice([None, "- Full-time", "Contract", "Full-time\n- Permanent", "", "-"])
        benefits = rng.choice([None, "Dental care", "Dental care\nVision care"])
        desc = rng.choice([None, 'Café team, "R&D"\nUses $ and $$', "Short"])
        block = ""
        if salary is not None or jtype is not None:
            block = '<div id="salaryInfoAndJobType">'
            if salary is not None:
                block += f'<span class="css-19j1a75">{esc(salary)}</span>'
            if jtype is not None:
                block += f'<span class="css-k5flys">{esc(jtype)}</span>'
            block += "</div>"
        ben = "" if benefits is None else '<div class="css-8tnble"><ul>' + "".join(
            f"<li>{esc(b)}</li>" for b in benefits.split("\n")) + "</ul></div>"
        dsc = "" if desc is None else f'<div id="jobDescriptionText">{esc(desc)}</div>'
        page = ('<html><head><script>var jd = "<div id=\\"jobDescriptionText\\">decoy</div>";</script></head>'
                f'<body><h1>T</h1>{block}{ben}{dsc}</body></html>')
        rows.append((f"job_{i}", i, page, None))
        jt = None if jtype is None else jtype
        expected.append((f"job_{i}", i, jt, salary, benefits, desc))
    df = spark.createDataFrame(rows, "job_id string, page_id bigint, html string, fetched_at timestamp_ntz")
    got = [tuple(r) for r in postings.extract_details(df).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    cleaned = {r.job_id: r.job_type for r in postings.clean_job_type(df).collect()}
    for jid, _, jt, *_ in expected:
        want = None if not jt else jt.replace("-", "").strip()
        assert cleaned[jid] == want


def test_per_card_age_option(spark):
    # Invented page: each card carries its own age element.
    card = ('<div class="job_seen_beacon"><h2 class="jobTitle"><a id="job_{i}" href="/j{i}">T</a></h2>'
            '<span class="css-qvloho"><span class="css-10pe3me">Posted</span>Posted {i} days ago</span></div>')
    page = '<div id="mosaic-jobResults">' + "".join(card.format(i=i) for i in (1, 2, 3)) + "</div>"
    df = spark.createDataFrame([(1, 1, "https://x.example/", page, None)],
                               "page_id bigint, search_id bigint, url string, html string, fetched_at timestamp_ntz")
    shared = [r.job_post_date for r in postings.job_listings(df).collect()]
    own = sorted(r.job_post_date for r in postings.job_listings(df, per_card=True).collect())
    assert shared == ["1 days"] * 3
    assert own == ["1 days", "2 days", "3 days"]


def test_trees_are_freed_with_their_page():
    gc.collect()
    html_dom.parse("<div><p>one<p>two<ul><li>a<li>b</ul></div>")
    assert gc.collect() == 0


def test_records_are_given_out_every_few_pages():
    pages = pa.RecordBatch.from_pydict({"page_id": range(250), "html": [f"<a>{k}</a><a>x</a>" for k in range(250)]})
    spec = extract.RecordSpec(fields=(extract.FieldSpec("text", ()),), record="a")
    blocks = list(extract._extract_batches(iter([pages]), spec, ["page_id"], "html", None))
    assert [b.num_rows for b in blocks] == [200, 200, 100]
    assert [r["text"] for b in blocks for r in b.to_pylist()] == [t for k in range(250) for t in (str(k), "x")]
