"""Job-posting jobs on the stored pages, checked against brute-force Python over the
extracted rows, reference SQL for the text-only jobs, and a CSV round trip."""

import re
from collections import Counter

import pytest

from expected import dash_pairs, work_mode
from compare import data_dir, duckdb_rows, same_rows
from tessera.plans import documents, postings
from tessera.plans.reference_sql import reference_sql
from tessera.sources.tables import read_table


@pytest.mark.parametrize("name,module", [("page_counts", postings), ("search_urls", postings),
                                         ("strip_non_ascii", documents), ("dash_dollar_pairs", documents)])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, name, module, folder):
    path = data_dir(folder)
    got = [tuple(r) for r in getattr(module, f"{name}_job")(spark, path).collect()]
    ok, msg = same_rows(got, duckdb_rows(reference_sql(name), path))
    assert ok, msg


@pytest.fixture(scope="module")
def pages(spark):
    return read_table(spark, data_dir("odd"), "result_pages")


@pytest.fixture(scope="module")
def details(spark):
    return read_table(spark, data_dir("odd"), "detail_pages")


@pytest.fixture(scope="module")
def listing_rows(spark, pages):
    return postings.listing_rows(pages, keep=("page_id", "fetched_at")).collect()


def test_cards_only_from_the_result_list(spark, pages, listing_rows):
    assert all(r.job_id != "job_decoy" for r in listing_rows)
    per_page = Counter(r.page_id for r in listing_rows)
    for r in pages.select("page_id", "html").collect():
        assert per_page.get(r.page_id, 0) <= r.html.count("job_seen_beacon")


def test_listings_dedup_matches_brute_force(spark, pages, listing_rows):
    best, n = {}, Counter()
    for r in listing_rows:
        if r.job_id is None:
            continue
        n[r.job_id] += 1
        key = (r.fetched_at, r.page_id, r.card_pos)
        if r.job_id not in best or key < best[r.job_id][0]:
            best[r.job_id] = (key, r)
    expected = [(r.job_title, r.job_url, r.job_id, r.company_name, r.job_location, r.work_mode, r.job_post_date,
                 k[0], n[j]) for j, (k, r) in best.items()]
    got = [tuple(r) for r in postings.listings_dedup(pages).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def py_clean(s):
    return None if s is None else dash_pairs("".join(c for c in s if ord(c) < 128))


def test_job_details_matches_brute_force(spark, details):
    raw = postings.extract_details(details, keep=("job_id",)).collect()
    expected = []
    for r in raw:
        jt = r.job_type_text.replace("-", "").strip() if r.job_type_text else None
        row = [r.job_id, jt, r.job_description, r.salary, r.benefits]
        if any(c is not None and c != "" for c in row):
            expected.append(tuple(py_clean(c) for c in row))
    got = [tuple(r) for r in postings.job_details(details).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_postings_joined_matches_brute_force(spark, pages, details):
    listings = {r.job_id: r for r in postings.listings_dedup(pages).collect()}
    latest = {}
    for r in postings.extract_details(details, keep=("job_id", "page_id", "fetched_at")).collect():
        jt = r.job_type_text.replace("-", "").strip() if r.job_type_text else None
        vals = (jt, r.salary, r.benefits, r.job_description)
        key = (r.fetched_at, r.page_id, tuple("" if v is None else v for v in vals))
        if r.job_id not in latest or key > latest[r.job_id][0]:
            latest[r.job_id] = (key, tuple(py_clean(v) for v in vals))
    expected = []
    for j, l in listings.items():
        d = latest.get(j, (None, (None,) * 4))[1]
        expected.append((j, l.job_title, l.job_url, l.company_name, l.job_location, l.work_mode, l.job_post_date, *d))
    got = [tuple(r) for r in postings.postings_joined(pages, details).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_work_mode_counts(spark, pages, listing_rows):
    expected = Counter(r.work_mode for r in listing_rows)
    got = postings.work_mode_counts(pages).collect()
    assert {r.work_mode: r.n for r in got} == dict(expected)
    assert [r.n for r in got] == sorted((r.n for r in got), reverse=True)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_jobs_estimate_within_five_percent(spark, folder):
    searches = read_table(spark, data_dir(folder), "searches")
    pages = read_table(spark, data_dir(folder), "result_pages")
    keyword = {r.search_id: r.keyword for r in searches.collect()}
    page_kw = {r.page_id: keyword[r.search_id] for r in pages.select("page_id", "search_id").collect()}
    exact = {kw: set() for kw in page_kw.values()}
    for r in postings.extract_cards(pages).collect():
        if r.job_id is not None:
            exact[page_kw[r.page_id]].add(r.job_id)
    got = {r.keyword: r.approx_distinct_jobs for r in postings.listing_distinct_jobs_approx(searches, pages).collect()}
    assert set(got) == set(exact)
    for kw, ids in exact.items():
        assert abs(got[kw] - len(ids)) <= 0.05 * len(ids), kw


def test_scrape_coverage_matches_brute_force(spark):
    path = data_dir("odd")
    searches = read_table(spark, path, "searches")
    pages = read_table(spark, path, "result_pages")
    cards = Counter(r.page_id for r in postings.extract_cards(pages).collect())
    urls, n_cards = {}, Counter()
    for r in pages.select("page_id", "search_id", "url").collect():
        urls.setdefault(r.search_id, set()).add(r.url)
        n_cards[r.search_id] += cards.get(r.page_id, 0)
    counts = {r.search_id: r.n_pages for r in postings.page_counts(searches).collect()}
    expected = [(r.search_id, r.keyword, counts[r.search_id], len(urls.get(r.search_id, ())), n_cards[r.search_id])
                for r in searches.collect()]
    got = [tuple(r) for r in postings.scrape_coverage(searches, pages).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_csv_export_round_trip(spark, work_dir):
    path = data_dir("odd")
    pages = read_table(spark, path, "result_pages")
    details = read_table(spark, path, "detail_pages")
    first = {r.output_name: r.rows_appended for r in postings.export_job_tables(spark, pages, details, work_dir).collect()}
    second = {r.output_name: r.rows_appended for r in postings.export_job_tables(spark, pages, details, work_dir).collect()}
    assert first == second
    for name, headers, df in (("job_lst", postings.LISTING_HEADERS, postings.job_listings(pages)),
                              ("job_details_list", postings.DETAIL_HEADERS, postings.job_details(details))):
        back = postings.read_csv(spark, f"{work_dir}/{name}", headers)
        assert back.columns == list(headers)
        norm = lambda rows: Counter(tuple("" if v is None else v for v in r) for r in rows)
        expected = norm(df.collect())
        assert norm(back.collect()) == expected + expected
        assert first[name] == sum(expected.values())
        header_line = spark.read.text(f"{work_dir}/{name}").first()[0]
        assert header_line.split(",")[0] == headers[0]



def test_fresh_export_refuses_an_existing_folder(spark, work_dir):
    path = data_dir("odd")
    pages = read_table(spark, path, "result_pages")
    details = read_table(spark, path, "detail_pages")
    out = f"{work_dir}/fresh"
    counts = {r.output_name: r.rows_appended
              for r in postings.export_job_tables(spark, pages, details, out, mode="new").collect()}
    assert counts["job_lst"] == postings.job_listings(pages).count()
    with pytest.raises(Exception):
        postings.export_job_tables(spark, pages, details, out, mode="new")
    with pytest.raises(ValueError):
        postings.append_csv(postings.job_listings(pages), f"{work_dir}/other", postings.LISTING_HEADERS, "overwrite")
    back = postings.read_csv(spark, f"{out}/job_lst", postings.LISTING_HEADERS)
    assert back.count() == counts["job_lst"]

@pytest.mark.parametrize("text,expected", [
    ("$26 - $31 an hour", (26.0, 31.0, "hour")),
    ("$42,000–$51,000 a year", (42000.0, 51000.0, "year")),
    ("Up to $80,000 a year", (None, 80000.0, "year")),
    ("From $52 an hour", (52.0, None, "hour")),
    ("$47.50 an hour", (47.5, 47.5, "hour")),
    ("$3,000 per Month", (3000.0, 3000.0, "month")),
    ("Competitive", (None, None, None)),
    (None, (None, None, None)),
])
def test_salary_figures(spark, text, expected):
    df = spark.createDataFrame([(text,)], "salary string")
    row = postings.salary_figures(df).first()
    assert (row.salary_min, row.salary_max, row.pay_period) == expected


def test_salary_ranges_match_python(spark, details):
    def parse(s):
        if s is None:
            return (None, None, None)
        nums = [float(x.replace(",", "")) for x in re.findall(r"\$([0-9][0-9,]*(?:\.[0-9]+)?)", s)]
        low = s.lstrip().lower()
        first = nums[0] if nums else None
        second = nums[1] if len(nums) > 1 else first
        period = re.search(r"\b(?:an?|per)\s+(hour|day|week|month|year)\b", s, re.I)
        return (None if low.startswith("up to") else first, None if low.startswith("from") else second,
                period.group(1).lower() if period else None)

    for r in postings.salary_ranges(details).collect():
        assert (r.salary_min, r.salary_max, r.pay_period) == parse(r.salary), r.salary


def test_split_work_mode_matches_python(spark):
    rows = postings.split_work_mode_job(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        assert (r.job_location, r.work_mode) == (work_mode(r.location_text) if r.location_text is not None else (None, None)), r


def test_clean_post_date_matches_python(spark):
    path = data_dir("odd")
    rows = postings.clean_post_date_job(spark, path).collect()
    assert len(rows) == read_table(spark, path, "result_pages").count()
    for r in rows:
        expected = None
        if r.outer_text is not None and r.label is not None:
            expected = r.outer_text.replace(r.label, "").replace("ago", "").strip()
        assert r.job_post_date == expected, r


def test_clean_job_type_matches_python(spark):
    path = data_dir("odd")
    rows = postings.clean_job_type_job(spark, path).collect()
    assert len(rows) == read_table(spark, path, "detail_pages").count()
    for r in rows:
        expected = r.job_type_text.replace("-", "").strip() if r.job_type_text else None
        assert r.job_type == expected, r


def test_drop_empty_detail_rows_matches_python(spark, details):
    raw = postings.detail_rows(details).collect()
    expected = [tuple(r) for r in raw if any(v is not None and v != "" for v in r)]
    got = [tuple(r) for r in postings.drop_empty_detail_rows(details).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_drop_empty_rows_hand_case(spark):
    rows = [(None, None, None, None, None), ("", "", None, "", None), (None, None, " ", None, None),
            ("j1", None, None, None, None), (None, "", "", "", "x")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in postings.DETAIL_COLUMNS))
    got = [tuple(r) for r in postings.drop_empty_rows(df).collect()]
    assert sorted(got, key=repr) == sorted(rows[2:], key=repr)
