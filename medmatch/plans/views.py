"""Model-ready views and the labelled, featurised pair table.

``user_view`` and ``job_view`` turn the raw tables into one row per entity
with coordinates, embeddings and standardised career fields; ``training_pairs``
joins them into labelled applicant–posting pairs with the seven features.
Resolvers (geocoder, address cleaner, embedder) are arguments, so the same
plan runs against a service, a stored lookup table or the built-in lexical
embedder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, PipelineConfig
from ..functions.career import career_requirement, career_years_from_label
from ..functions.common import clean_str, null_if_empty
from ..functions.pay import DAYS_PER_MONTH, net_monthly
from ..functions.specialty import fold_specialty, specialty_set, user_specialty
from ..functions.vectors import dot, unit_vector
from ..operators import enrich as E
from ..operators.broadcast import small_side
from ..operators.pairs import application_edges
from ..operators.ranking import dense_row_index
from ..operators.sampling import labelled_pairs
from ..session import cut_lineage
from ..functions.career import career_fit
from ..functions.geo import whole_km

PAIR_COLUMNS = ["index", "doctor_id", "board_id", "spec_match", "distance_home", "distance_office",
                "career_years", "pay", "career_match", "career_gap", "is_career_irrelevant",
                "similarity", "applied"]
# What the views need of the raw tables. It is stored first: addresses, texts and the other columns are read one after the other.
USER_VIEW_INPUT = ["u_id", "major_specialty", "detail_specialty", "r_address", "u_home_addr", "u_office_addr", "career_years",
                   "resume_text", "board_idx"]
JOB_VIEW_INPUT = ["board_idx", "specialties", "pay_type_name", "pay_day", "pay_month", "pay_year", "address", "region",
                  "career_req_desc", "title", "content"]


def user_embedding_text(raw_users: DataFrame) -> DataFrame:
    """Text to embed per applicant: specialty | '경력 N년' | home address | résumé text."""
    years = career_years_from_label("career_years")
    parts = F.array(user_specialty("major_specialty", "detail_specialty"),
                    F.concat(F.lit("경력 "), years.cast("string"), F.lit("년")),
                    clean_str("u_home_addr"), clean_str("resume_text"))
    text = F.array_join(F.filter(parts, lambda p: p.isNotNull() & (F.trim(p) != "")), " | ")
    return raw_users.select("u_id", text.alias("text"))


def job_embedding_text(postings: DataFrame, content_col: str = "content") -> DataFrame:
    """Text to embed per posting: title, blank line, body; null when both are empty."""
    parts = F.array(clean_str("title"), clean_str(content_col))
    text = F.array_join(F.filter(parts, lambda p: p.isNotNull()), "\n\n")
    return postings.select("board_idx", null_if_empty(text).alias("text"))


def user_view(raw_users: DataFrame, geocoder, cleaner, embedder="hashing",
              cache_path: str | None = None) -> DataFrame:
    """One row per applicant: specialty, home and office coordinates, career years,
    applied list and résumé embedding."""
    raw_users = cut_lineage(raw_users.select(*USER_VIEW_INPUT))
    base = raw_users.select(
        "u_id", user_specialty("major_specialty", "detail_specialty").alias("specialty"),
        F.coalesce(clean_str("r_address"), clean_str("u_home_addr")).alias("home_addr"),
        clean_str("u_office_addr").alias("office_addr"),
        career_years_from_label("career_years").cast("int").alias("career_years"), "board_idx")
    points = E.geocode_users(base.select("u_id", "home_addr", "office_addr"), geocoder, cleaner, cache_path)
    vecs = E.embed_table(user_embedding_text(raw_users), "u_id", "text", embedder)
    view = (base.join(points, "u_id", "left").join(vecs, "u_id", "left")
            .select("u_id", "specialty", "home_lat", "home_lon", "office_lat", "office_lon",
                    "career_years", "board_idx", F.col("vector").alias("embedding")))
    return cut_lineage(view)


def monthly_pay_from_names(type_name, pay_day, pay_month, pay_year) -> F.Column:
    """Monthly won by pay type label: net as is, gross converted to net, daily x 20."""
    t = F.regexp_replace(F.col(type_name), " ", "")
    return (F.when(t.contains("Net(세후)월급"), F.col(pay_month).cast("double"))
            .when(t.contains("Gross(세전)연봉"), net_monthly(F.col(pay_year)).cast("double"))
            .when(t.contains("Day일급"), F.col(pay_day).cast("double") * DAYS_PER_MONTH)
            .otherwise(F.col(pay_month).cast("double")))


def job_view(raw_postings: DataFrame, geocoder, cleaner, embedder="hashing",
             cache_path: str | None = None) -> DataFrame:
    """One row per posting: specialties, monthly pay, employer coordinates,
    embedding and the career requirement range."""
    raw_postings = cut_lineage(raw_postings.select(*JOB_VIEW_INPUT))
    req = career_requirement("career_req_desc")
    base = raw_postings.select(
        "board_idx", "specialties",
        monthly_pay_from_names("pay_type_name", "pay_day", "pay_month", "pay_year").alias("pay"),
        "address", "region", "career_req_desc",
        req["min"].alias("job_min_career_years"), req["max"].alias("job_max_career_years"),
        req["irrelevant"].alias("job_is_career_irrelevant"))
    points, _, _ = E.geocode_jobs(base.select("board_idx", "address", "region"), geocoder, cleaner, cache_path)
    vecs = E.embed_table(job_embedding_text(raw_postings), "board_idx", "text", embedder)
    view = (base.join(points, "board_idx", "left").join(vecs, "board_idx", "left")
            .select("board_idx", "specialties", "pay", "org_lat", "org_lon", F.col("vector").alias("embedding"),
                    "career_req_desc", "job_min_career_years", "job_max_career_years",
                    "job_is_career_irrelevant"))
    return cut_lineage(view)


def eligible_jobs(jobs: DataFrame) -> DataFrame:
    """Postings with coordinates, pay and a non-empty specialty set."""
    return (jobs.withColumn("spec_set", specialty_set("specialties"))
            .filter(F.col("org_lat").isNotNull() & F.col("org_lon").isNotNull() & F.col("pay").isNotNull()
                    & F.col("spec_set").isNotNull() & (F.size("spec_set") > 0)))


def eligible_users(users: DataFrame) -> DataFrame:
    """Applicants with a specialty, career years and both home and office coordinates."""
    return users.filter(F.col("u_id").isNotNull() & F.col("specialty").isNotNull()
                        & F.col("career_years").isNotNull()
                        & F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull()
                        & F.col("office_lat").isNotNull() & F.col("office_lon").isNotNull())


def user_side(users: DataFrame) -> DataFrame:
    """What pairs need of an applicant; the vector is scaled once per applicant, not per pair."""
    return users.select("u_id", fold_specialty(F.trim("specialty")).alias("spec"), "career_years", "home_lat", "home_lon",
                        "office_lat", "office_lon", unit_vector("embedding").alias("user_vec"))


def job_side(jobs: DataFrame) -> DataFrame:
    """What pairs need of a posting."""
    return jobs.select("board_idx", specialty_set("specialties").alias("spec_set"), "pay", "org_lat", "org_lon",
                       unit_vector("embedding").alias("job_vec"), "job_min_career_years", "job_max_career_years",
                       "job_is_career_irrelevant")


def pair_features() -> dict[str, F.Column]:
    """The seven model features over a row with an applicant's and a posting's side."""
    fit = career_fit("career_years", "job_min_career_years", "job_max_career_years", "job_is_career_irrelevant")
    return {"spec_match": F.array_contains("spec_set", F.col("spec")).cast("int"),
            "distance_home": whole_km("home_lat", "home_lon", "org_lat", "org_lon"),
            "distance_office": whole_km("office_lat", "office_lon", "org_lat", "org_lon"),
            "career_match": fit["career_match"], "career_gap": fit["career_gap"],
            "is_career_irrelevant": fit["is_career_irrelevant"], "similarity": dot("user_vec", "job_vec")}


def small_jobs(jobs: DataFrame) -> DataFrame:
    """Posting sides, broadcast when few enough for their vectors' length."""
    length = jobs.agg(F.max(F.size("job_vec"))).first()[0] or 0
    return small_side(jobs, row_bytes=8 * max(length, 0) + 256)


def training_pairs(users: DataFrame, jobs: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Labelled applicant–posting pairs with the seven model features.

    Positives are each eligible user's applications to eligible postings;
    negatives are sampled from all eligible postings (ratio and seed from
    ``cfg``).
    """
    jobs_ok, users_ok = job_side(eligible_jobs(jobs)), eligible_users(users)
    edges = (application_edges(users_ok.select("u_id", "board_idx"))
             .join(jobs_ok.select("board_idx"), "board_idx", "left_semi"))
    pairs = labelled_pairs(edges, jobs_ok.select("board_idx"), cfg.negative_ratio, cfg.seed)
    df = pairs.join(user_side(users_ok), "u_id").join(small_jobs(jobs_ok), "board_idx")
    feats = df.select(F.col("u_id").alias("doctor_id"), F.col("board_idx").alias("board_id"),
                      F.col("career_years").cast("int").alias("career_years"), F.col("pay").cast("double").alias("pay"),
                      F.col("applied").cast("int").alias("applied"), *[c.alias(n) for n, c in pair_features().items()])
    return dense_row_index(feats, ["doctor_id", "board_id"]).select(*PAIR_COLUMNS)
