"""What stored job pages say about the job market: new jobs, posting days, pay and skills.

The jobs here join the three posting tables.  An opened job belongs to the keyword of the
search whose result page it was opened from.  Rows that decide a result are picked with
``min``/``max`` of a struct, which Spark combines before the shuffle, so a keyword that holds
a large share of the jobs is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.medians import value_spread
from ..sources.tables import read_tables
from .postings import DEFAULT, BoardSelectors, extract_cards, extract_details, listing_rows

# A term: letters, marks and decimal digits of any script.
TERM = r"[\p{L}\p{M}\p{Nd}]+"
# A dollar amount with thousands commas, a decimal part and a K for thousands.
AMOUNT = r"\$[0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?[Kk]?"
PERIOD = r"(?iU)\b(hour|day|week|month|year)\b"
# How old a posting is: "Posted 30+ days ago", or posted on the day the page was stored.
POSTED_AGO = r"(?i)posted\s*([0-9]+)(\+?) days? ago"
POSTED_TODAY = r"(?i)just posted|posted\s*today"


def new_jobs_per_search(searches: DataFrame, result_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    """For each run of a search, the jobs that no earlier run of the same search had shown.

    Runs with the same keyword and place are one search (NULL places are equal), in the order
    of ``searched_at``, then ``search_id``.  Later runs never change the rows of earlier ones.
    """
    shown = ("fetched_at", "page_id", "card_pos", "job_title", "job_url", "company_name")
    cards = listing_rows(result_pages, sel, keep=("page_id", "search_id", "fetched_at")).where(F.col("job_id").isNotNull())
    runs = searches.select("search_id", "keyword", "location_text", "searched_at")
    first = (cards.select("search_id", "job_id", *shown).join(runs, "search_id")
             .groupBy("keyword", "location_text", "job_id").agg(F.min(F.struct("searched_at", "search_id", *shown)).alias("first")))
    return first.select("first.search_id", "keyword", "location_text", "job_id", "first.job_title", "first.job_url", "first.company_name")


def posting_dates(result_pages: DataFrame, sel: BoardSelectors = DEFAULT) -> DataFrame:
    """The day each job was posted, from the first sighting whose card tells its age.

    ``or_earlier`` marks ages such as '30+ days'.  Both columns are NULL for a job whose cards
    never tell.
    """
    cards = extract_cards(result_pages, sel, keep=("page_id", "fetched_at"), per_card=True).where(F.col("job_id").isNotNull())
    age = F.col("age_text")
    days = F.when(age.rlike(POSTED_AGO), F.regexp_extract(age, POSTED_AGO, 1).try_cast("int")).when(age.rlike(POSTED_TODAY), 0)
    told = F.struct("fetched_at", "page_id", "card_pos", days.alias("days"), (F.regexp_extract(age, POSTED_AGO, 2) == "+").alias("more"))
    first = cards.groupBy("job_id").agg(F.min(F.when(days.isNotNull(), told)).alias("first"))
    return first.select("job_id", F.date_sub(F.col("first.fetched_at").cast("date"), F.col("first.days")).alias("posted_on"),
                        F.col("first.more").alias("or_earlier"))


def details_by_keyword(searches: DataFrame, result_pages: DataFrame, detail_pages: DataFrame,
                       sel: BoardSelectors = DEFAULT) -> DataFrame:
    """Extracted details of each opened job with the keyword of the search that led to it."""
    pages = result_pages.select("page_id", "search_id").join(searches.select("search_id", "keyword"), "search_id")
    details = extract_details(detail_pages, sel, keep=("job_id", "page_id", "fetched_at"))
    return details.join(pages.select("page_id", "keyword"), "page_id")


def amounts(salary: Column) -> Column:
    """All dollar amounts of a salary text as numbers."""
    found = F.regexp_extract_all(salary, F.lit(AMOUNT), F.lit(0))
    return F.transform(found, lambda a: F.translate(a, "$,Kk", "").cast("double") * F.when(F.lower(a).endswith("k"), 1000.0).otherwise(1.0))


def pay_by_keyword(searches: DataFrame, result_pages: DataFrame, detail_pages: DataFrame,
                   sel: BoardSelectors = DEFAULT) -> DataFrame:
    """Number of jobs with pay, and their median, lowest and highest pay, per keyword and period.

    A job's pay is the middle between its lowest and highest amount, in the latest of its
    details that tell an amount and a period.
    """
    told = details_by_keyword(searches, result_pages, detail_pages, sel).where(F.col("salary").rlike(AMOUNT) & F.col("salary").rlike(PERIOD))
    latest = told.groupBy("keyword", "job_id").agg(F.max(F.struct("fetched_at", "page_id", "salary"))["salary"].alias("salary"))
    pay = latest.select("keyword", F.lower(F.regexp_extract("salary", PERIOD, 1)).alias("pay_period"),
                        ((F.array_min(amounts(F.col("salary"))) + F.array_max(amounts(F.col("salary")))) / 2).alias("pay"))
    return value_spread(pay, ["keyword", "pay_period"], "pay").select(
        "keyword", "pay_period", F.col("n").alias("n_jobs"), F.col("median").alias("median_pay"),
        F.col("lowest").alias("lowest_pay"), F.col("highest").alias("highest_pay"))


def description_terms(searches: DataFrame, result_pages: DataFrame, detail_pages: DataFrame,
                      sel: BoardSelectors = DEFAULT) -> DataFrame:
    """How many jobs of each keyword use a term in their description, as a share of the
    keyword's jobs, and ``lift``: that share over the term's share in all jobs.

    A job counts once per keyword and once over all, however often it was opened.  Terms are
    made different within a description before they are shuffled, and jobs are counted in two
    steps, so a term that nearly every job uses is counted by many tasks.
    """
    described = (details_by_keyword(searches, result_pages, detail_pages, sel).where("job_description != ''")
                 .select("keyword", "job_id", "job_description").distinct())
    terms = F.array_distinct(F.transform(F.regexp_extract_all("job_description", F.lit(TERM), F.lit(0)), F.lower))
    used = described.select("keyword", "job_id", F.explode(terms).alias("term")).distinct()
    jobs = described.groupBy("keyword").agg(F.countDistinct("job_id").alias("_jobs"))
    everywhere = used.select("job_id", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("_n"))
    all_jobs = described.agg(F.countDistinct("job_id")).scalar()
    share = F.col("n_jobs") / F.col("_jobs")
    return (used.groupBy("keyword", "term").agg(F.count(F.lit(1)).alias("n_jobs")).join(jobs, "keyword").join(everywhere, "term")
            .select("keyword", "term", "n_jobs", share.alias("job_share"), (share / (F.col("_n") / all_jobs)).alias("lift")))


# Jobs over a data folder ------------------------------------------------------------

def new_jobs_per_search_job(spark, data_dir):
    return new_jobs_per_search(*read_tables(spark, data_dir, "searches", "result_pages"))


def posting_dates_job(spark, data_dir):
    return posting_dates(*read_tables(spark, data_dir, "result_pages"))


def pay_by_keyword_job(spark, data_dir):
    return pay_by_keyword(*read_tables(spark, data_dir, "searches", "result_pages", "detail_pages"))


def description_terms_job(spark, data_dir):
    return description_terms(*read_tables(spark, data_dir, "searches", "result_pages", "detail_pages"))
