"""Job-market jobs against plain Python over the extracted cards and details."""

import datetime as dt
import re
import unicodedata
from collections import defaultdict
from statistics import median

import pytest

from compare import data_dir, same_rows
from tessera.plans import job_market, postings
from tessera.sources import replaced
from tessera.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def cards(spark, path):
    return postings.listing_rows(read_table(spark, path, "result_pages"), keep=("page_id", "search_id", "fetched_at")).collect()


def opened(spark, path):
    """Details with their keywords, joined in plain Python."""
    keyword = defaultdict(list)
    for r in read_table(spark, path, "searches").collect():
        keyword[r.search_id].append(r.keyword)
    of_page = defaultdict(list)
    for r in read_table(spark, path, "result_pages").select("page_id", "search_id").collect():
        of_page[r.page_id] += keyword[r.search_id]
    rows = postings.extract_details(read_table(spark, path, "detail_pages"), keep=("job_id", "page_id", "fetched_at")).collect()
    return [(k, r) for r in rows for k in of_page[r.page_id]]


@FOLDERS
def test_new_jobs_are_those_of_no_earlier_run(spark, folder):
    path = data_dir(folder)
    runs, shown = read_table(spark, path, "searches").collect(), defaultdict(list)
    for r in cards(spark, path):
        if r.job_id is not None:
            shown[r.search_id].append(r)
    seen, expected = set(), []
    for run in sorted(runs, key=lambda r: (r.searched_at, r.search_id)):
        for r in sorted(shown[run.search_id], key=lambda r: (r.fetched_at, r.page_id, r.card_pos)):
            key = (run.keyword, run.location_text, r.job_id)
            if key not in seen:
                seen.add(key)
                expected.append((run.search_id, *key, r.job_title, r.job_url, r.company_name))
    ok, msg = same_rows([tuple(r) for r in job_market.new_jobs_per_search_job(spark, path).collect()], expected)
    assert ok, msg


def test_repeated_searches_in_an_unnamed_place(spark):
    # made-up runs of one search, the later one listed first
    page = '<ul id="mosaic-jobResults">{}</ul>'
    card = '<li class="job_seen_beacon"><h2 class="jobTitle"><a id="{}" href="/x">t</a></h2></li>'
    day = dt.datetime(2024, 1, 1)
    searches = [(1, "k", None, None, day + dt.timedelta(1)), (2, "k", None, None, day), (3, "k", "here", None, day)]
    pages = [(n, n, "https://jobs.example.test/", page.format("".join(card.format(j) for j in jobs)), day)
             for n, jobs in ((1, "ab"), (2, "bc"), (3, "a"))]
    got = job_market.new_jobs_per_search(
        spark.createDataFrame(searches, "search_id long, keyword string, location_text string, count_text string, searched_at timestamp_ntz"),
        spark.createDataFrame(pages, "page_id long, search_id long, url string, html string, fetched_at timestamp_ntz"))
    assert {(r.search_id, r.job_id) for r in got.collect()} == {(2, "b"), (2, "c"), (1, "a"), (3, "a")}


@FOLDERS
def test_posting_dates(spark, folder):
    path, found = data_dir(folder), {}
    rows = postings.extract_cards(read_table(spark, path, "result_pages"), keep=("page_id", "fetched_at"), per_card=True).collect()
    for r in sorted((r for r in rows if r.job_id is not None), key=lambda r: (r.fetched_at, r.page_id, r.card_pos)):
        text, posted = (r.age_text or "").lower(), (None, None)
        for part in text.split("posted")[1:]:
            number = part.lstrip().split(" ")[0]
            if number.removesuffix("+").isascii() and number.removesuffix("+").isdigit() and re.match(r"\S+ days? ago", part.lstrip()):
                posted = (r.fetched_at.date() - dt.timedelta(int(number.removesuffix("+"))), number.endswith("+"))
                break
        if posted[0] is None and ("just posted" in text or "posted today" in text):
            posted = (r.fetched_at.date(), False)
        if found.get(r.job_id, (None,))[0] is None:
            found[r.job_id] = posted
    assert {r.job_id: (r.posted_on, r.or_earlier) for r in job_market.posting_dates_job(spark, path).collect()} == found
    assert any(more for _, more in found.values())


@FOLDERS
def test_pay_by_keyword(spark, folder):
    path, latest = data_dir(folder), {}
    for keyword, r in sorted(opened(spark, path), key=lambda x: (x[1].fetched_at, x[1].page_id, (x[1].salary or "").encode())):
        words = re.findall(r"\w+", (r.salary or "").lower())
        period = next((w for w in words if w in ("hour", "day", "week", "month", "year")), None)
        amounts = []
        for part in (r.salary or "").split("$")[1:]:
            number = re.match(r"[\d,]*\d(\.\d+)?", part)
            if number:
                amounts.append(float(number[0].replace(",", "")) * (1000 if part[number.end():][:1] in ("K", "k") and part[number.end():] else 1))
        if period and amounts:
            latest[keyword, r.job_id] = (period, (min(amounts) + max(amounts)) / 2)
    pay = defaultdict(list)
    for (keyword, _), (period, value) in latest.items():
        pay[keyword, period].append(value)
    expected = [(*k, len(v), median(v), min(v), max(v)) for k, v in pay.items()]
    ok, msg = same_rows([tuple(r) for r in job_market.pay_by_keyword_job(spark, path).collect()], expected)
    assert ok and expected, msg


@FOLDERS
def test_description_terms(spark, folder):
    path, used, jobs = data_dir(folder), defaultdict(set), defaultdict(set)
    for keyword, r in opened(spark, path):
        if r.job_description:
            text = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in r.job_description)
            for term in {w.lower() for w in text.split(" ") if w}:
                used[keyword, term].add(r.job_id)
                used[None, term].add(r.job_id)
            jobs[keyword].add(r.job_id)
            jobs[None].add(r.job_id)
    expected = [(k, t, len(v), len(v) / len(jobs[k]), len(v) / len(jobs[k]) / (len(used[None, t]) / len(jobs[None])))
                for (k, t), v in used.items() if k is not None]
    ok, msg = same_rows([tuple(r) for r in job_market.description_terms_job(spark, path).collect()], expected)
    assert ok, msg


def test_result_counts_are_read_from_the_page(spark):
    count = '<div class="x jobsearch-JobCountAndSortPane-jobCount"><span>{}</span></div>'
    texts = [count.format("3,544+ jobs"), count.format("no jobs"), count.format("14 jobs") + count.format("90 jobs"),
             f"<script>{count.format('45 jobs')}</script>", count.format("99999999999999 jobs"), ""]
    pages = spark.createDataFrame([(k, 7, t) for k, t in enumerate(texts)], "page_id long, search_id long, html string")
    got = postings.page_result_counts(pages).orderBy("page_id").collect()
    assert [(r.count_text, r.n_pages) for r in got] == [
        ("3,544+ jobs", 236), ("no jobs", None), ("14 jobs", 0), (None, None), ("99999999999999 jobs", None), (None, None)]


def test_exports_are_replaced_and_read_back_whole(spark, work_dir):
    result_pages, detail_pages = (read_table(spark, data_dir("odd"), t) for t in ("result_pages", "detail_pages"))
    postings.export_job_tables(spark, result_pages, detail_pages, work_dir)
    for _ in range(2):
        counts = {r.output_name: r.rows_stored for r in postings.replace_job_tables(spark, result_pages, detail_pages, work_dir).collect()}
    for name, rows, headers in (("job_lst", postings.job_listings(result_pages), postings.LISTING_HEADERS),
                                ("job_details_list", postings.job_details(detail_pages), postings.DETAIL_HEADERS)):
        stored = postings.read_csv(spark, f"{work_dir}/{name}", headers).na.fill("").collect()
        ok, msg = same_rows([tuple(r) for r in stored], [tuple(r) for r in rows.na.fill("").collect()])
        assert ok and counts[name] == len(stored), msg


def test_a_crash_leaves_the_old_or_the_new_contents(spark, work_dir, monkeypatch):
    path, rename = f"{work_dir}/names", replaced.rename
    for value, stop_at, left in (("a", None, "a"), ("b", 0, "a"), ("c", 1, "c"), ("d", None, "d")):
        done = []

        def stopping(*args):
            if len(done) == stop_at:
                raise KeyboardInterrupt
            done.append(args)
            rename(*args)

        monkeypatch.setattr(replaced, "rename", stopping)
        try:
            replaced.replace_csv(spark.createDataFrame([(value,)], "name string"), path, postings.CSV_OPTIONS)
        except KeyboardInterrupt:
            pass
        monkeypatch.setattr(replaced, "rename", rename)
        assert [r.name for r in postings.read_csv(spark, path, ["name"]).collect()] == [left]
