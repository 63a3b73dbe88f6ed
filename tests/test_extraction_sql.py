"""Each extraction operator against its DuckDB statement, on the regular and the odd tables."""

import pytest

from medmatch.operators import audit as A
from medmatch.operators import pairs as R
from medmatch.operators import pay as Y
from medmatch.operators import postings as P
from medmatch.operators import users as U
from medmatch.operators.ranking import dense_row_index
from medmatch.sources.tables import Sources

from .conftest import assert_same, duck_for, scale_dir

W = ("2024-09-01", "2025-08-31")
AS_OF = "2025-08"


def _cases(src):
    kept = P.online_postings(src.postings, *W)
    edges = U.posting_applications(src.applications, kept)
    users = U.applicants(edges)
    months = U.career_months(src.resumes, src.resume_careers, AS_OF)
    bands = U.career_bands(months)
    spec = P.posting_specialties(kept, src.posting_codes, src.code_dict)
    req = R.career_requirements(src.postings, src.code_dict)
    return {
        "join_audit": (lambda: A.join_audit(src), A.JOIN_AUDIT_SQL),
        "active_postings": (lambda: P.active_postings(src.postings, *W), P.ACTIVE_POSTINGS_SQL),
        "online_postings": (lambda: kept, P.ONLINE_POSTINGS_SQL),
        "posting_channels": (lambda: P.posting_channels(src.postings), P.POSTING_CHANNELS_SQL),
        "posting_specialties": (lambda: spec, P.POSTING_SPECIALTIES_SQL),
        "posting_apply_methods": (lambda: P.posting_apply_methods(kept, src.postings, src.code_dict),
                                  P.POSTING_APPLY_METHODS_SQL),
        "decode_postings": (lambda: P.decode_postings(kept, src.postings, src.companies, src.code_dict),
                            P.DECODE_POSTINGS_SQL),
        "pay_label_join": (lambda: P.pay_label_join(kept, src.postings, src.code_dict), P.PAY_LABEL_JOIN_SQL),
        "posting_pay_columns": (lambda: P.posting_pay_columns(src.postings), P.POSTING_PAY_COLUMNS_SQL),
        "posting_labels": (lambda: P.posting_labels(src.postings), P.POSTING_LABELS_SQL),
        "dedupe_by_key": (lambda: P.dedupe_by_key(src.postings), P.DEDUPE_BY_KEY_SQL),
        "limit_rows": (lambda: P.limit_rows(src.postings, 1000), P.LIMIT_ROWS_SQL),
        "required_value_check": (lambda: P.required_value_check(kept, spec), P.REQUIRED_VALUE_CHECK_SQL),
        "posting_applications": (lambda: edges, U.POSTING_APPLICATIONS_SQL),
        "default_resumes": (lambda: U.default_resumes(src.resumes, users).select("resume_idx", "u_id", "address"),
                            U.DEFAULT_RESUMES_SQL),
        "career_months": (lambda: months, U.CAREER_MONTHS_SQL),
        "career_bands": (lambda: bands, U.CAREER_BANDS_SQL),
        "career_years": (lambda: U.career_years(bands), U.CAREER_YEARS_SQL),
        "resume_wishes": (lambda: U.resume_wishes(src.resumes, src.resume_codes, src.code_dict),
                          U.RESUME_WISHES_SQL),
        "preference_code_join": (lambda: U.preference_code_join(src.preferences, src.code_dict),
                                 U.PREFERENCE_CODE_JOIN_SQL),
        "matching_preferences": (lambda: U.matching_preferences(src.preferences, src.code_dict),
                                 U.MATCHING_PREFERENCES_SQL),
        "applied_lists": (lambda: U.applied_lists(edges), U.APPLIED_LISTS_SQL),
        "specialty_lookup": (lambda: U.specialty_lookup(src.user_specialties, users), U.SPECIALTY_LOOKUP_SQL),
        "user_specialty": (lambda: U.user_specialty(src.user_specialties), U.USER_SPECIALTY_SQL),
        "user_addresses": (lambda: U.user_addresses(src.resumes, src.user_details), U.USER_ADDRESSES_SQL),
        "application_edges": (lambda: R.application_edges(U.applied_lists(edges)), R.APPLICATION_EDGES_SQL),
        "dense_row_index": (lambda: dense_row_index(edges, ["u_id", "board_idx"]).select(
            "index", "u_id", "board_idx"), R.DENSE_ROW_INDEX_SQL),
        "unapplied_candidates": (lambda: R.unapplied_candidates(edges, kept), R.UNAPPLIED_CANDIDATES_SQL),
        "career_requirements": (lambda: req, R.CAREER_REQUIREMENTS_SQL),
        "pair_career_fit": (lambda: R.pair_career_fit(edges, U.career_years(bands), req), R.PAIR_CAREER_FIT_SQL),
        "specialty_match": (lambda: R.specialty_match(
            edges, U.user_specialty(U.specialty_lookup(src.user_specialties, users)), spec),
            R.SPECIALTY_MATCH_SQL),
        "distinct_worklist": (lambda: __import__("medmatch.plans.jobs", fromlist=["x"]).distinct_worklist(
            src.spark, src.folder), U.DISTINCT_WORKLIST_SQL),
    }


NAMES = [
    "active_postings", "online_postings", "posting_channels", "posting_specialties", "posting_apply_methods",
    "decode_postings", "pay_label_join", "posting_pay_columns", "posting_labels", "dedupe_by_key",
    "limit_rows", "required_value_check", "posting_applications", "default_resumes", "career_months",
    "career_bands", "career_years", "resume_wishes", "preference_code_join", "matching_preferences",
    "applied_lists", "specialty_lookup", "user_specialty", "user_addresses", "application_edges",
    "dense_row_index", "unapplied_candidates", "career_requirements", "pair_career_fit", "specialty_match",
    "distinct_worklist", "join_audit"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, scale, name):
    folder = scale_dir(scale)
    build, sql = _cases(Sources(spark, folder))[name]
    assert_same(build(), duck_for(folder), sql)
