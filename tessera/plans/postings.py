"""Job postings from stored job-board pages.

Searches record a keyword and the result-count text; result pages hold a list of job
cards; detail pages hold the pane shown when a card is opened.  The jobs here turn them
into a listings table (one row per card) and a details table (one row per opened card),
plus the checks and rollups built on them.

HTML is read once per page inside Spark tasks (``extract_records``); everything after
that -- splitting the location, cleaning the age and job type, character cleaning,
de-duplication, joins and counts -- is native Spark expressions and aggregations.

Selectors are parameters whose defaults are the job board's generated class names, which
change over time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.text import (
    dash_dollar_pairs, first_number, form_encode, remove_all, strip_non_ascii, ustrip,
)
from ..operators.extract import FieldSpec, RecordSpec, extract_records
from ..sources.replaced import replace_csv, settle
from ..sources.tables import read_table


@dataclass(frozen=True)
class BoardSelectors:
    """Where things sit on the job board's pages."""

    results: str = "#mosaic-jobResults"
    card: str = ".job_seen_beacon"
    title: str = ".jobTitle"
    link: str = "a"
    company: str = ".css-63koeb"
    location: str = ".css-1p0sjhy"
    age: str = ".css-qvloho"
    age_label: str = ".css-10pe3me"
    salary_and_type: str = "#salaryInfoAndJobType"
    job_type: str = ".css-k5flys"
    salary: str = ".css-19j1a75"
    benefits: str = ".css-8tnble"
    description: str = "#jobDescriptionText"
    result_count: str = ".jobsearch-JobCountAndSortPane-jobCount"


DEFAULT = BoardSelectors()
LISTING_COLUMNS = ("job_title", "job_url", "job_id", "company_name", "job_location", "work_mode", "job_post_date")
DETAIL_COLUMNS = ("job_id", "job_type", "job_description", "salary", "benefits")
# Headers of the exported CSV files, in column order.
LISTING_HEADERS = ("Job Title", "Job URL", "Job ID", "Company Name", "Job Location", "Work Mode", "Job Post Date")
DETAIL_HEADERS = ("Job ID", "Job Type", "Job Description", "Salary", "Benefits")
# Result-page address: q is the form-encoded keyword, start the first result's offset.
SEARCH_URL_TEMPLATE = "https://jobs.example.test/jobs?q={q}&l=Toronto%2C+ON&radius=50&start={start}"
PAGE_SIZE = 15
PAGE_STRIDE = 10
# "Hybrid remote in X" / "Remote in X" (the mode is optional; 'in' has no word boundary).
WORK_MODE_PATTERN = r"(?Ud)\A(Hybrid remote|Remote)?\s*in\s*([^\n]*)$"


# Searches ---------------------------------------------------------------------------

def page_counts(searches: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Full result pages per search: floor(first number of the count text / page size)."""
    n = first_number("count_text")
    return searches.select(
        "search_id", "keyword", "count_text",
        F.floor(n / F.lit(page_size)).try_cast("int").alias("n_pages"),
    )


def page_result_counts(result_pages: DataFrame, sel: BoardSelectors = DEFAULT, page_size: int = PAGE_SIZE) -> DataFrame:
    """The result count that each stored page announces, and how many full pages that makes."""
    spec = RecordSpec(fields=(FieldSpec("count_text", (sel.result_count,), scope="page"),))
    found = extract_records(result_pages, spec, keep=["page_id", "search_id"], url_col=None)
    return found.withColumn("n_pages", F.floor(first_number("count_text") / F.lit(page_size)).try_cast("int"))


def _template_pieces(template: str) -> list:
    pieces, rest = [], template
    while rest:
        i_q, i_s = rest.find("{q}"), rest.find("{start}")
        nxt = min([i for i in (i_q, i_s) if i >= 0], default=-1)
        if nxt < 0:
            pieces.append(rest)
            break
        pieces.append(rest[:nxt])
        token = "{q}" if nxt == i_q else "{start}"
        pieces.append(token)
        rest = rest[nxt + len(token):]
    return [p for p in pieces if p != ""]


def search_urls(searches: DataFrame, template: str = SEARCH_URL_TEMPLATE,
                page_size: int = PAGE_SIZE, stride: int = PAGE_STRIDE) -> DataFrame:
    """One row per result page to fetch for each search with at least one full page."""
    counted = page_counts(searches, page_size).where(F.col("n_pages") > 0)
    pages = counted.select(
        "search_id", "keyword",
        F.explode(F.sequence(F.lit(0), F.col("n_pages") - 1)).alias("page_no"),
    ).withColumn("start", F.col("page_no") * F.lit(stride))
    parts = []
    for piece in _template_pieces(template):
        if piece == "{q}":
            parts.append(form_encode("keyword"))
        elif piece == "{start}":
            parts.append(F.col("start").cast("string"))
        else:
            parts.append(F.lit(piece))
    return pages.withColumn("url", F.concat(*parts))


# Result pages -----------------------------------------------------------------------

def card_spec(sel: BoardSelectors = DEFAULT, per_card: bool = False) -> RecordSpec:
    """Card fields.  The posting age is read from the page's first age element, so all
    cards of a page share it; ``per_card=True`` reads each card's own age instead."""
    age_scope = "record" if per_card else "page"
    return RecordSpec(
        container=(sel.results,),
        record=sel.card,
        position_column="card_pos",
        fields=(
            FieldSpec("job_title", (sel.title,)),
            FieldSpec("job_url", (sel.title, sel.link), attr="href"),
            FieldSpec("job_id", (sel.title, sel.link), attr="id"),
            FieldSpec("company_name", (sel.company,)),
            FieldSpec("location_text", (sel.location,)),
            FieldSpec("age_text", (sel.age,), scope=age_scope),
            FieldSpec("age_label", (sel.age, sel.age_label), scope=age_scope),
        ),
    )


def extract_cards(result_pages: DataFrame, sel: BoardSelectors = DEFAULT,
                  keep=("page_id",), per_card: bool = False) -> DataFrame:
    """Raw fields of every job card inside the result list, in document order."""
    return extract_records(result_pages, card_spec(sel, per_card), keep=keep)


def work_mode_columns(location_text: str = "location_text") -> dict:
    text = F.col(location_text)
    matched = text.rlike(WORK_MODE_PATTERN)
    return {
        "job_location": F.when(matched, F.regexp_extract(text, WORK_MODE_PATTERN, 2)).otherwise(ustrip(text)),
        "work_mode": F.when(matched, F.nullif(F.regexp_extract(text, WORK_MODE_PATTERN, 1), F.lit(""))),
    }


def split_work_mode(cards: DataFrame, location_text: str = "location_text") -> DataFrame:
    """Work mode ('Hybrid remote', 'Remote' or NULL) and place from the card's location text."""
    return cards.withColumns(work_mode_columns(location_text))


def post_date(outer: str = "age_text", label: str = "age_label"):
    """The age text without its label and without 'ago', stripped; NULL if either is missing."""
    cleaned = ustrip(remove_all(remove_all(F.col(outer), F.col(label)), "ago"))
    return F.when(F.col(outer).isNotNull() & F.col(label).isNotNull(), cleaned)


def age_spec(sel: BoardSelectors = DEFAULT) -> RecordSpec:
    return RecordSpec(fields=(
        FieldSpec("outer_text", (sel.age,), scope="page"),
        FieldSpec("label", (sel.age, sel.age_label), scope="page"),
    ))


def clean_post_date(result_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    """Per result page, the posting age shown on it as short text such as '3 days'."""
    ages = extract_records(result_pages, age_spec(sel), keep=["page_id"], url_col=None)
    return ages.withColumn("job_post_date", post_date("outer_text", "label"))


def listing_rows(result_pages: DataFrame, sel: BoardSelectors = DEFAULT,
                 keep=("page_id",), per_card: bool = False) -> DataFrame:
    """Card rows with the seven listing columns plus the ``keep`` page columns and card_pos."""
    cards = extract_cards(result_pages, sel, keep=keep, per_card=per_card)
    return cards.withColumns(work_mode_columns()).withColumn("job_post_date", post_date()).select(
        *keep, "card_pos", *LISTING_COLUMNS
    )


def job_listings(result_pages: DataFrame, sel: BoardSelectors = DEFAULT, per_card: bool = False) -> DataFrame:
    """The listings table: one row per job card, repeats across pages kept."""
    return listing_rows(result_pages, sel, per_card=per_card).select(*LISTING_COLUMNS)


def work_mode_counts(result_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    return (
        job_listings(result_pages, sel).groupBy("work_mode").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("work_mode"))
    )


def listings_dedup(result_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    """One row per job id, from its first sighting (earliest fetch, then lower page id,
    then earlier card), with how many cards carried it."""
    rows = listing_rows(result_pages, sel, keep=("page_id", "fetched_at")).where(F.col("job_id").isNotNull())
    others = [c for c in LISTING_COLUMNS if c != "job_id"]
    first = F.min(F.struct("fetched_at", "page_id", "card_pos", *others)).alias("first")
    agg = rows.groupBy("job_id").agg(first, F.count(F.lit(1)).alias("n_cards"))
    return agg.select(
        *[F.col(f"first.{c}").alias(c) if c != "job_id" else F.col("job_id") for c in LISTING_COLUMNS],
        F.col("first.fetched_at").alias("first_seen"), "n_cards",
    )


# Detail pages -----------------------------------------------------------------------

def detail_spec(sel: BoardSelectors = DEFAULT) -> RecordSpec:
    return RecordSpec(fields=(
        FieldSpec("job_type_text", (sel.salary_and_type, sel.job_type), scope="page"),
        FieldSpec("salary", (sel.salary_and_type, sel.salary), scope="page"),
        FieldSpec("benefits", (sel.benefits,), scope="page"),
        FieldSpec("job_description", (sel.description,), scope="page"),
    ))


def extract_details(detail_pages: DataFrame, sel: BoardSelectors = DEFAULT,
                    keep=("job_id", "page_id")) -> DataFrame:
    """Raw type, salary, benefits and description of each opened job; NULL when absent."""
    return extract_records(detail_pages, detail_spec(sel), keep=list(keep), url_col=None)


def job_type_from(text_col: str = "job_type_text"):
    """Every '-' removed, then stripped; NULL or '' text gives NULL."""
    text = F.col(text_col)
    return F.when(text.isNotNull() & (text != ""), ustrip(remove_all(text, "-")))


def clean_job_type(detail_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    details = extract_details(detail_pages, sel)
    return details.select("job_id", "page_id", "job_type_text", job_type_from().alias("job_type"))


def detail_rows(detail_pages: DataFrame, sel: BoardSelectors = DEFAULT, keep=("job_id",)) -> DataFrame:
    """Extracted detail rows with the job type cleaned, before any row is dropped."""
    details = extract_details(detail_pages, sel, keep=keep)
    extra = [c for c in keep if c != "job_id"]
    return details.select("job_id", job_type_from().alias("job_type"), "job_description", "salary", "benefits", *extra)


def drop_empty_rows(df: DataFrame, cols=DETAIL_COLUMNS) -> DataFrame:
    """Keep rows where at least one of ``cols`` is neither NULL nor ''."""
    return df.where(F.greatest(*[F.coalesce(F.col(c) != "", F.lit(False)) for c in cols]))


def drop_empty_detail_rows(detail_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    return drop_empty_rows(detail_rows(detail_pages, sel))


def clean_characters(df: DataFrame, cols) -> DataFrame:
    """Delete non-ASCII characters, then mark dollar pairs, in each of ``cols``."""
    return df.withColumns({c: dash_dollar_pairs(strip_non_ascii(c)) for c in cols})


def job_details(detail_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    """The details table: extracted, job type cleaned, empty rows dropped, characters cleaned."""
    return clean_characters(drop_empty_detail_rows(detail_pages, sel), DETAIL_COLUMNS)


def postings_joined(result_pages: DataFrame, detail_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    """Each job's first listing with its latest opened details (latest fetch, then higher page id)."""
    listings = listings_dedup(result_pages, sel)
    details = clean_characters(detail_rows(detail_pages, sel, keep=("job_id", "page_id", "fetched_at")),
                               DETAIL_COLUMNS[1:])
    latest = details.groupBy("job_id").agg(
        F.max(F.struct("fetched_at", "page_id", "job_type", "salary", "benefits", "job_description")).alias("d")
    )
    return listings.join(latest, "job_id", "left").select(
        "job_id", "job_title", "job_url", "company_name", "job_location", "work_mode", "job_post_date",
        F.col("d.job_type").alias("job_type"), F.col("d.salary").alias("salary"),
        F.col("d.benefits").alias("benefits"), F.col("d.job_description").alias("job_description"),
    )


# Salary figures ---------------------------------------------------------------------

# A dollar amount: digits with thousands commas and optional cents.
DOLLAR_AMOUNT = r"\$([0-9][0-9,]*(?:\.[0-9]+)?)"
# The pay period named after the amount ("an hour", "a year", "per month", ...).
PAY_PERIOD = r"(?i)\b(?:an?|per)\s+(hour|day|week|month|year)\b"


def salary_figures(df: DataFrame, col: str = "salary") -> DataFrame:
    """Numeric bounds and pay period of a salary text: '$26 - $31 an hour' gives 26, 31,
    'hour'; 'Up to $80,000 a year' has no minimum; 'From $52 an hour' has no maximum; a
    single amount is both bounds.  Text without an amount gives NULLs."""
    amounts = F.transform(F.regexp_extract_all(F.col(col), F.lit(DOLLAR_AMOUNT), 1),
                          lambda a: F.replace(a, F.lit(","), F.lit("")).try_cast("double"))
    first, second = F.try_element_at(amounts, F.lit(1)), F.try_element_at(amounts, F.lit(2))
    text = F.lower(F.ltrim(F.col(col)))
    up_to, from_ = text.startswith("up to"), text.startswith("from")
    return df.withColumns({
        "salary_min": F.when(up_to, F.lit(None).cast("double")).otherwise(first),
        "salary_max": F.when(from_, F.lit(None).cast("double")).otherwise(F.coalesce(second, first)),
        "pay_period": F.nullif(F.lower(F.regexp_extract(F.col(col), PAY_PERIOD, 1)), F.lit("")),
    })


def salary_ranges(detail_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    """Per opened job: the salary text and its numeric bounds and pay period."""
    details = extract_details(detail_pages, sel).select("job_id", "page_id", "salary")
    return salary_figures(details)


# Coverage and rollups ---------------------------------------------------------------

def _card_ids(result_pages: DataFrame, sel: BoardSelectors) -> DataFrame:
    spec = RecordSpec(container=(sel.results,), record=sel.card, position_column="card_pos",
                      fields=(FieldSpec("job_id", (sel.title, sel.link), attr="id"),))
    return extract_records(result_pages, spec, keep=["page_id"], url_col=None)


def listing_distinct_jobs_approx(searches: DataFrame, result_pages: DataFrame, sel: BoardSelectors = DEFAULT,
                                 rsd: float = 0.01) -> DataFrame:
    """Estimated distinct job ids per keyword over all its pages (HyperLogLog++)."""
    pages = result_pages.select("page_id", "search_id").join(searches.select("search_id", "keyword"), "search_id")
    ids = _card_ids(result_pages, sel).select("page_id", "job_id")
    return (
        pages.join(ids, "page_id", "left")
        .groupBy("keyword")
        .agg(F.approx_count_distinct("job_id", rsd).cast("double").alias("approx_distinct_jobs"))
    )


def scrape_coverage(searches: DataFrame, result_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    """Per search: expected full pages, distinct stored page addresses and stored cards."""
    spec = RecordSpec(container=(sel.results,), record=sel.card, position_column="card_pos", fields=())
    cards = extract_records(result_pages, spec, keep=["page_id"], url_col=None)
    cards_per_page = cards.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_cards"))
    per_search = (
        result_pages.select("page_id", "search_id", "url")
        .join(cards_per_page, "page_id", "left")
        .groupBy("search_id")
        .agg(F.countDistinct("url").alias("pages_stored"),
             F.coalesce(F.sum("n_cards"), F.lit(0)).cast("bigint").alias("cards_stored"))
    )
    return (
        page_counts(searches).join(per_search, "search_id", "left")
        .select("search_id", "keyword", "n_pages",
                F.coalesce("pages_stored", F.lit(0)).cast("bigint").alias("pages_stored"),
                F.coalesce("cards_stored", F.lit(0)).cast("bigint").alias("cards_stored"))
    )


# CSV export -------------------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def with_headers(df: DataFrame, headers) -> DataFrame:
    return df.toDF(*headers)


# Export modes: add part files to a folder, or write a fresh export into a folder that
# must not exist yet.  An export is never replaced in place, so nothing is deleted.
EXPORT_MODES = {"append": "append", "new": "errorifexists"}


def append_csv(df: DataFrame, path: str, headers, mode: str = "append") -> int:
    """Append ``df`` under ``path`` as UTF-8 CSV part files, each with a header row
    (``mode='new'``: the folder must not exist yet).  Returns the number of rows
    written, counted during the write itself."""
    if mode not in EXPORT_MODES:
        raise ValueError(f"mode must be one of {sorted(EXPORT_MODES)}, not {mode!r}")
    counted = Observation("rows")
    with_headers(df, headers).observe(counted, F.count(F.lit(1)).alias("n")).write.mode(EXPORT_MODES[mode]).options(
        **CSV_OPTIONS
    ).csv(path)
    return int(counted.get["n"])


def read_csv(spark: SparkSession, path: str, headers) -> DataFrame:
    settle(spark, path)
    schema = ", ".join(f"`{h}` STRING" for h in headers)
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def export_job_tables(spark: SparkSession, result_pages: DataFrame, detail_pages: DataFrame, out_dir: str,
                      sel: BoardSelectors = DEFAULT, mode: str = "append") -> DataFrame:
    """Append the listings and details of all stored pages to ``out_dir``/job_lst and
    ``out_dir``/job_details_list (with ``mode='new'``, write them as a fresh export into
    folders that must not exist yet), and report how many rows each received."""
    n_listings = append_csv(job_listings(result_pages, sel), f"{out_dir}/job_lst", LISTING_HEADERS, mode)
    n_details = append_csv(job_details(detail_pages, sel), f"{out_dir}/job_details_list", DETAIL_HEADERS, mode)
    return spark.createDataFrame(
        [("job_lst", n_listings), ("job_details_list", n_details)], "output_name string, rows_appended bigint"
    )


def replace_job_tables(spark: SparkSession, result_pages: DataFrame, detail_pages: DataFrame, out_dir: str,
                       sel: BoardSelectors = DEFAULT) -> DataFrame:
    """Write the listings and details of all stored pages in place of what ``out_dir``/job_lst
    and ``out_dir``/job_details_list held, and report how many records each holds now.

    Earlier contents move to folders beside them (see ``sources/replaced.py``)."""
    options, stored = CSV_OPTIONS | {"quoteAll": "true", "maxRecordsPerFile": "1000000"}, []
    for name, rows, headers in (("job_lst", job_listings(result_pages, sel), LISTING_HEADERS),
                                ("job_details_list", job_details(detail_pages, sel), DETAIL_HEADERS)):
        replace_csv(with_headers(rows, headers), f"{out_dir}/{name}", options)
        stored.append((name, read_csv(spark, f"{out_dir}/{name}", headers).count()))
    return spark.createDataFrame(stored, "output_name string, rows_stored bigint")


# Jobs over a data folder ------------------------------------------------------------

def page_counts_job(spark, data_dir):
    return page_counts(read_table(spark, data_dir, "searches"))


def page_result_counts_job(spark, data_dir):
    return page_result_counts(read_table(spark, data_dir, "result_pages"))


def search_urls_job(spark, data_dir):
    return search_urls(read_table(spark, data_dir, "searches"))


def extract_cards_job(spark, data_dir):
    return extract_cards(read_table(spark, data_dir, "result_pages"))


def split_work_mode_job(spark, data_dir):
    cards = extract_cards(read_table(spark, data_dir, "result_pages"))
    return split_work_mode(cards).select("page_id", "card_pos", "location_text", "job_location", "work_mode")


def clean_post_date_job(spark, data_dir):
    return clean_post_date(read_table(spark, data_dir, "result_pages"))


def job_listings_job(spark, data_dir):
    return job_listings(read_table(spark, data_dir, "result_pages"))


def work_mode_counts_job(spark, data_dir):
    return work_mode_counts(read_table(spark, data_dir, "result_pages"))


def salary_ranges_job(spark, data_dir):
    return salary_ranges(read_table(spark, data_dir, "detail_pages"))


def listings_dedup_job(spark, data_dir):
    return listings_dedup(read_table(spark, data_dir, "result_pages"))


def extract_details_job(spark, data_dir):
    return extract_details(read_table(spark, data_dir, "detail_pages"))


def clean_job_type_job(spark, data_dir):
    return clean_job_type(read_table(spark, data_dir, "detail_pages"))


def drop_empty_detail_rows_job(spark, data_dir):
    return drop_empty_detail_rows(read_table(spark, data_dir, "detail_pages"))


def job_details_job(spark, data_dir):
    return job_details(read_table(spark, data_dir, "detail_pages"))


def postings_joined_job(spark, data_dir):
    return postings_joined(read_table(spark, data_dir, "result_pages"), read_table(spark, data_dir, "detail_pages"))


def listing_distinct_jobs_approx_job(spark, data_dir):
    return listing_distinct_jobs_approx(read_table(spark, data_dir, "searches"),
                                        read_table(spark, data_dir, "result_pages"))


def scrape_coverage_job(spark, data_dir):
    return scrape_coverage(read_table(spark, data_dir, "searches"), read_table(spark, data_dir, "result_pages"))


def job_scrape_export_job(spark, data_dir, out_dir: str | None = None):
    """Run the whole scrape export on stored pages into a fresh (or given) folder."""
    from ..session import new_work_dir

    out_dir = out_dir or new_work_dir(spark, "job_scrape_export")
    return export_job_tables(spark, read_table(spark, data_dir, "result_pages"),
                             read_table(spark, data_dir, "detail_pages"), out_dir)
