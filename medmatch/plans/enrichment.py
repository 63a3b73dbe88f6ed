"""Runnable enrichment jobs: coordinates, views and labelled pairs of a folder's tables.

What the geocoder and the address cleaner answered lies in the tables
``gazetteer`` and ``address_rewrites``; both are joined like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, PipelineConfig
from ..operators import enrich as E
from ..operators import pairs as R
from ..operators import users as U
from ..functions.text import html_to_text, one_line
from ..operators.topics import TopicEmbedder, learn_topics
from ..session import scratch_path, stage
from ..sources.tables import Sources
from . import extract, views


def rewrites(src: Sources) -> DataFrame:
    """Replies of the address cleaner: raw, cleaned."""
    return src.address_rewrites.select(F.col("raw_address").alias("raw"), F.col("reply").alias("cleaned"))


def all_addresses(src: Sources) -> DataFrame:
    """Distinct addresses of employers, default résumés and profiles."""
    return E.distinct_addresses((src.companies, "hos_addr"), (U.default_resumes(src.resumes), "address"),
                                (src.user_details, "u_home_addr"), (src.user_details, "u_office_addr"))


def geocode_table(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates and status of every distinct address, through a new cache."""
    src = Sources(spark, folder)
    return E.geocode_table(all_addresses(src), src.gazetteer, scratch_path(spark, "geocode-cache"), cache_failures=True)


def clean_address_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned forms of the addresses that the geocoder does not know."""
    src = Sources(spark, folder)
    found = E.geocode_table(all_addresses(src), src.gazetteer)
    return E.clean_address_table(found.filter(F.col("status") != E.OK), rewrites(src))


def user_points(src: Sources) -> DataFrame:
    return E.geocode_users(U.user_addresses(src.resumes, src.user_details), src.gazetteer, rewrites(src))


def geocode_users(spark: SparkSession, folder: str) -> DataFrame:
    """Home and office coordinates of every applicant."""
    return user_points(Sources(spark, folder))


def _places(src: Sources) -> DataFrame:
    return extract.raw_postings(src, DEFAULT, clean_content=False).select("board_idx", "address", "region")


def geocode_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Employer coordinates of every kept posting."""
    src = Sources(spark, folder)
    return E.geocode_jobs(_places(src), src.gazetteer, rewrites(src))[0]


def enrichment_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every call to the geocoder and to the address cleaner that geocoding the postings takes."""
    src = Sources(spark, folder)
    _, attempts, cleaning = E.geocode_jobs(_places(src), src.gazetteer, rewrites(src), scratch_path(spark, "geocode-cache"))
    cleaned = cleaning.select(F.lit("address_cleaning").alias("log"), F.lit("cleaning").alias("stage"), "board_idx",
                              F.col("raw").alias("address"), "cleaned")
    return attempts.withColumn("log", F.lit("geocode")).unionByName(cleaned, allowMissingColumns=True)


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses, located and failed rows of applicants' homes and offices and of employers."""
    src = Sources(spark, folder)
    users = U.user_addresses(src.resumes, src.user_details).join(user_points(src), "u_id", "left")
    places = _places(src)
    jobs = places.join(E.geocode_jobs(places, src.gazetteer, rewrites(src))[0], "board_idx", "left")
    return (E.enrichment_coverage(users, "user_home", "home_addr", "home_lat")
            .unionByName(E.enrichment_coverage(users, "user_office", "office_addr", "office_lat"))
            .unionByName(E.enrichment_coverage(jobs, "job_employer", "address", "org_lat")))


def posting_texts(src: Sources) -> DataFrame:
    """Title and cleaned body of every posting."""
    return views.job_embedding_text(src.postings.select("board_idx", "title", one_line(html_to_text("content")).alias("content")))


def text_embedder(src: Sources) -> TopicEmbedder:
    """The embedder learned from all postings and default résumés; one model for every window, so that vectors compare."""
    def learn() -> DataFrame:
        resumes = U.resume_text(src.resumes).select(F.col("resume_text").alias("text"))
        return learn_topics(posting_texts(src).select("text").unionByName(resumes)).table(src.spark)

    return TopicEmbedder.of_table(stage(src.spark, src.folder, "text_embedder", learn))


def user_view_of(src: Sources, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return views.user_view(extract.raw_users(src, cfg), src.gazetteer, rewrites(src), text_embedder(src))


def job_view_of(src: Sources, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return views.job_view(extract.raw_postings(src, cfg), src.gazetteer, rewrites(src), text_embedder(src))


def training_pairs_of(src: Sources, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Labelled pairs of one window."""
    return views.training_pairs(user_view_of(src, cfg), job_view_of(src, cfg), cfg)


def user_view(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready applicants of the default window."""
    return user_view_of(Sources(spark, folder))


def job_view(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready postings of the default window."""
    return job_view_of(Sources(spark, folder))


def training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled applicant–posting pairs with their features, of the default window."""
    return training_pairs_of(Sources(spark, folder))


def pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Whole km from each applicant's home and office to the employer, per application edge."""
    src = Sources(spark, folder)
    jobs = E.geocode_jobs(_places(src), src.gazetteer, rewrites(src))[0]
    return R.pair_distances(extract.window_edges(src), user_points(src), jobs)


def eligible_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of the job view with coordinates, pay and a non-empty specialty set."""
    return views.eligible_jobs(job_view(spark, folder)).select(
        "board_idx", "specialties", "pay", "org_lat", "org_lon", "job_min_career_years",
        "job_max_career_years", "job_is_career_irrelevant")


def eligible_users(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants of the user view with a specialty, career years and both home and office points."""
    return views.eligible_users(user_view(spark, folder)).select(
        "u_id", "specialty", "career_years", "home_lat", "home_lon", "office_lat", "office_lon")
