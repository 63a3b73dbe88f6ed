"""Runnable jobs: each takes a session and the folder holding the source
tables, applies the default parameters (window 2024-09-01..2025-08-31,
as-of month 2025-08, seed 42, ratio 3) and returns the result DataFrame.

They are the entry points a scheduler calls; everything they do is in the
operators, so other parameters are a matter of calling those directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT as C
from ..operators import audit
from ..operators import pairs as R
from ..operators import pay as Y
from ..operators import postings as P
from ..operators import sampling as S
from ..operators import users as U
from ..operators.ranking import dense_row_index
from ..functions.vectors import parse_vector, unit_vector
from ..operators import enrich as E
from ..session import scratch_path
from ..sources.io import csv_sink
from ..sources.tables import Sources, table_path
from ..streaming.ingest import ingest_all
from .enrichment import posting_texts, text_embedder
from .extract import raw_postings, raw_users, read_posting_stage, window_edges
from .views import user_embedding_text as user_embedding_text_of


def _kept(src: Sources) -> DataFrame:
    return P.online_postings(src.postings, C.window_start, C.window_end)


def _applicants(src: Sources) -> DataFrame:
    return U.applicants(window_edges(src))


# -- postings ---------------------------------------------------------------

def active_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings published and lying wholly inside the window."""
    return P.active_postings(Sources(spark, folder).postings, C.window_start, C.window_end)


def online_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Active postings that take at least one online application channel."""
    return _kept(Sources(spark, folder))


def posting_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Published postings' channel lists, one row per listed code."""
    return P.posting_channels(Sources(spark, folder).postings)


def posting_specialties(spark: SparkSession, folder: str) -> DataFrame:
    """Specialty names per kept posting."""
    src = Sources(spark, folder)
    return P.posting_specialties(_kept(src), src.posting_codes, src.code_dict)


def posting_apply_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Channel names per kept posting."""
    src = Sources(spark, folder)
    return P.posting_apply_methods(_kept(src), src.postings, src.code_dict)


def decode_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Employer and dictionary names per kept posting."""
    src = Sources(spark, folder)
    return P.decode_postings(_kept(src), src.postings, src.companies, src.code_dict)


def pay_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Pay value labels per kept posting."""
    src = Sources(spark, folder)
    return P.pay_label_join(_kept(src), src.postings, src.code_dict)


def posting_pay_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Pay type name and pay in won per posting."""
    return P.posting_pay_columns(Sources(spark, folder).postings)


def posting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Incentive label per posting."""
    return P.posting_labels(Sources(spark, folder).postings)


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per posting id, latest registration first."""
    return P.dedupe_by_key(Sources(spark, folder).postings)


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1,000 postings by id, for trial runs."""
    return P.limit_rows(Sources(spark, folder).postings, 1000)


def html_corpus_text(spark: SparkSession, folder: str) -> DataFrame:
    """Posting HTML as clean text lines."""
    return P.html_corpus_text(Sources(spark, folder).postings)


def posting_text(spark: SparkSession, folder: str) -> DataFrame:
    """Posting HTML as one clean line."""
    return P.posting_text(Sources(spark, folder).postings)


def required_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Kept postings without a specialty (empty when the extract may proceed)."""
    src = Sources(spark, folder)
    kept = _kept(src)
    return P.required_value_check(kept, P.posting_specialties(kept, src.posting_codes, src.code_dict))


def job_features(spark: SparkSession, folder: str) -> DataFrame:
    """The raw posting table of the window."""
    return raw_postings(Sources(spark, folder))


def career_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum years and an irrelevant flag per posting."""
    src = Sources(spark, folder)
    return R.career_requirements(src.postings, src.code_dict)


def net_pay_table(spark: SparkSession, folder: str) -> DataFrame:
    """Net monthly pay of gross-salary postings."""
    return Y.net_pay_table(Sources(spark, folder).postings)


def gross_pay_table(spark: SparkSession, folder: str) -> DataFrame:
    """Gross yearly salary for net-monthly postings."""
    return Y.gross_pay_table(Sources(spark, folder).postings)


def monthly_pay(spark: SparkSession, folder: str) -> DataFrame:
    """All pay offers on one monthly won scale."""
    return Y.monthly_pay(Sources(spark, folder).postings)


# -- applicants -------------------------------------------------------------

def join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each of the extracts' joins would lose."""
    return audit.join_audit(Sources(spark, folder))


def pay_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Going rate: quartiles of monthly pay by specialty and zone over the window's postings.

    A pay value that stands for a label, such as 'to be agreed', is no amount.
    """
    src = Sources(spark, folder)
    rows = P.online_rows(src.postings, C.window_start, C.window_end)
    paid = (P.with_zone(P.without_pay_label(rows, src.code_dict), src.companies, src.code_dict)
            .select("board_idx", "zone").join(Y.monthly_pay(rows), "board_idx").filter(F.col("pay").isNotNull()))
    offers = paid.join(P.specialty_names(src.posting_codes, src.code_dict).distinct(), "board_idx").withColumnRenamed("name", "specialty")
    return Y.pay_quantiles(offers, ["specialty", "zone"], "pay", {"pay_p25": 0.25, "pay_median": 0.5, "pay_p75": 0.75})


def posting_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct applicant–posting edges of the window."""
    return window_edges(Sources(spark, folder))


def default_resumes(spark: SparkSession, folder: str) -> DataFrame:
    """Default résumés of the window's applicants."""
    src = Sources(spark, folder)
    return U.default_resumes(src.resumes, _applicants(src)).select("resume_idx", "u_id", "address")


def preference_code_join(spark: SparkSession, folder: str) -> DataFrame:
    """Preference list entries resolved to code names."""
    src = Sources(spark, folder)
    return U.preference_code_join(src.preferences, src.code_dict)


def resume_wishes(spark: SparkSession, folder: str) -> DataFrame:
    """Wished invite types, specialties and regions per user."""
    src = Sources(spark, folder)
    return U.resume_wishes(src.resumes, src.resume_codes, src.code_dict)


def matching_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Five preference name lists per user."""
    src = Sources(spark, folder)
    return U.matching_preferences(src.preferences, src.code_dict)


def career_months(spark: SparkSession, folder: str) -> DataFrame:
    """Career months per user as of 2025-08."""
    src = Sources(spark, folder)
    return U.career_months(src.resumes, src.resume_careers, C.as_of)


def career_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Career band labels per user."""
    return U.career_bands(career_months(spark, folder))


def career_years(spark: SparkSession, folder: str) -> DataFrame:
    """Whole career years per user."""
    return U.career_years(career_bands(spark, folder))


def applied_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Applied posting ids per applicant, pipe-joined."""
    return U.applied_lists(window_edges(Sources(spark, folder)))


def specialty_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One specialty row per applicant."""
    src = Sources(spark, folder)
    return U.specialty_lookup(src.user_specialties, _applicants(src))


def user_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Working specialty per specialty row."""
    return U.user_specialty(Sources(spark, folder).user_specialties)


def user_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Home and office address per user with a default résumé."""
    src = Sources(spark, folder)
    return U.user_addresses(src.resumes, src.user_details)


def resume_text(spark: SparkSession, folder: str) -> DataFrame:
    """Clean résumé text per applicant."""
    src = Sources(spark, folder)
    return U.resume_text(src.resumes, _applicants(src))


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """The raw applicant table of the window."""
    return raw_users(Sources(spark, folder))


def resume_content_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Title and body of the window's applicants' default résumés, as the source has them."""
    src = Sources(spark, folder)
    return U.resume_content_scan(src.resumes, _applicants(src))


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw posting table stored as a CSV stage table and read back into its schema.

    CSV keeps only text; conforming restores integer pay, dates and the
    column order, so the round trip gives back the table that was written.
    """
    path = scratch_path(spark, "posting-stage-csv")
    csv_sink(raw_postings(Sources(spark, folder)), path)
    return read_posting_stage(spark, path)


# -- pairs and sampling -----------------------------------------------------

def application_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Applied lists expanded back into integer edges."""
    return R.application_edges(applied_lists(spark, folder))


def dense_row_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless 0-based index over the window's edges in (u_id, board_idx) order."""
    edges = window_edges(Sources(spark, folder))
    return dense_row_index(edges, ["u_id", "board_idx"]).select("index", "u_id", "board_idx")


def unapplied_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant, eligible postings applied to and not applied to."""
    src = Sources(spark, folder)
    return R.unapplied_candidates(window_edges(src), _kept(src))


def specialty_match(spark: SparkSession, folder: str) -> DataFrame:
    """Specialty match flag per edge."""
    src = Sources(spark, folder)
    kept = _kept(src)
    edges = window_edges(src)
    spec = U.user_specialty(U.specialty_lookup(src.user_specialties, U.applicants(edges)))
    return R.specialty_match(edges, spec, P.posting_specialties(kept, src.posting_codes, src.code_dict))


def pair_career_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Career fit per edge."""
    src = Sources(spark, folder)
    years = U.career_years(U.career_bands(U.career_months(src.resumes, src.resume_careers, C.as_of)))
    return R.pair_career_fit(window_edges(src), years, R.career_requirements(src.postings, src.code_dict))


def negative_sampling(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled unapplied postings per applicant (ratio 3, seed 42)."""
    src = Sources(spark, folder)
    return S.negative_sampling(window_edges(src), _kept(src), C.negative_ratio, C.seed)


def labelled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Applied edges and sampled negatives with the applied label."""
    src = Sources(spark, folder)
    return S.labelled_pairs(window_edges(src), _kept(src), C.negative_ratio, C.seed)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """2,000 edges drawn without replacement (seed 42)."""
    return S.sample_rows(window_edges(Sources(spark, folder)), 2000, C.seed, ["board_idx", "u_id"])


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Label-stratified 80/20 split of the labelled pairs."""
    return S.stratified_holdout(labelled_pairs(spark, folder), "applied", C.holdout_fraction, C.seed)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five label-balanced folds of the labelled pairs."""
    return S.stratified_folds(labelled_pairs(spark, folder), C.folds, "applied", C.seed)


def group_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five folds that never split an applicant."""
    pairs = labelled_pairs(spark, folder)
    return S.group_folds(pairs, C.folds, "u_id", C.seed).select("u_id", "board_idx", "fold")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Positive class weight of the labelled pairs."""
    return S.class_weights(labelled_pairs(spark, folder))



# -- text, embeddings and ingestion ------------------------------------------

def user_embedding_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text to embed per applicant of the window."""
    return user_embedding_text_of(raw_users(Sources(spark, folder)))


def job_embedding_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text to embed per posting: title and cleaned body."""
    return posting_texts(Sources(spark, folder))


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    jobs = job_embedding_text(spark, folder).select(F.lit("posting").alias("entity"),
                                                    F.col("board_idx").cast("string").alias("key"), "text")
    users = user_embedding_text(spark, folder).select(F.lit("applicant").alias("entity"),
                                                      F.col("u_id").alias("key"), "text")
    return jobs.unionByName(users).withColumn("id", F.concat_ws(":", "entity", "key"))


def embed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of every posting text and applicant text by the model learned from them (null for empty text)."""
    texts = _texts(spark, folder)
    vecs = E.embed_table(texts, "id", "text", text_embedder(Sources(spark, folder)))
    return texts.join(vecs, "id", "left").select("entity", "key", "vector")


def unit_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored (JSON) embeddings parsed and scaled to unit length."""
    stored = embed_table(spark, folder).select("entity", "key", F.to_json("vector").alias("embedding_json"))
    return stored.select("entity", "key", unit_vector(parse_vector("embedding_json")).alias("vector"))


def pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of applicant and posting embeddings per application edge."""
    src = Sources(spark, folder)
    edges = window_edges(src)
    embedder = text_embedder(src)
    users = E.embed_table(user_embedding_text_of(raw_users(src)), "u_id", "text", embedder)
    jobs = E.embed_table(job_embedding_text(spark, folder), "board_idx", "text", embedder)
    user_vecs = users.select("u_id", unit_vector("vector").alias("user_vec"))
    job_vecs = jobs.select("board_idx", unit_vector("vector").alias("job_vec"))
    return R.pair_similarity(edges.select("u_id", "board_idx"), user_vecs, job_vecs)


def distinct_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses still to geocode against an empty cache."""
    src = Sources(spark, folder)
    addrs = E.distinct_addresses((src.companies, "hos_addr"), (U.default_resumes(src.resumes), "address"),
                                 (src.user_details, "u_home_addr"), (src.user_details, "u_office_addr"))
    cache = E.read_cache(spark, scratch_path(spark, "geocode-cache"))
    return E.address_worklist(addrs, cache)


def application_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the application log into the deduplicated edge table."""
    root = scratch_path(spark, "application-ingest")
    # As a pattern the path stands for one file as well as for a folder of part files.
    return ingest_all(spark, f"{folder}/applications.parque[t]", root)


__all__ = [n for n in dir() if not n.startswith("_") and n not in (
    "DataFrame", "SparkSession", "F", "C", "E", "Sources", "annotations",
    "parse_vector", "unit_vector", "scratch_path", "table_path", "ingest_all", "raw_postings", "raw_users",
    "window_edges", "read_posting_stage", "csv_sink", "posting_texts", "text_embedder", "user_embedding_text_of", "dense_row_index",
    "P", "R", "S", "U", "Y")]
