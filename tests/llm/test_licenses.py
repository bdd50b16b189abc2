import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridseer.llm import queries
from gridseer.llm.alignment import MATCH, PENALTY, banded_alignment
from gridseer.llm.license_templates import STANDARD_TEMPLATES, Template
from gridseer.llm.licenses import (
    LicenseScanConfig,
    TemplateIndex,
    scan_licenses,
    winnow,
)
from gridseer.llm.tables import read_corpus_table
from gridseer.llm.words import split_alphanumeric
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

INDEX = TemplateIndex(STANDARD_TEMPLATES, LicenseScanConfig())
MIT_TERMS = next(
    text
    for license_id, kind, text in STANDARD_TEMPLATES
    if (license_id, kind) == ("MIT", "terms")
)


def matches(*texts):
    return [
        match
        for text_matches in INDEX.matches(pa.array(texts)).to_pylist()
        for match in text_matches
    ]


def full_alignment_score(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal_score = scores[i, j] + (MATCH if template[i] == text[j] else -PENALTY)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - PENALTY, scores[i + 1, j] - PENALTY
        )
    return scores.max()


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=14)] * 2)
def test_wide_band_matches_full_alignment(template, text):
    alignment = banded_alignment(
        np.array(template), np.array(text), -len(template), len(text)
    )
    assert alignment.score == full_alignment_score(template, text)
    template_iter = iter(template)
    assert all(text[position] in template_iter for position in alignment.matched)


@settings(deadline=None)
@given(
    st.text("abc", min_size=11, max_size=11),
    st.lists(st.text("abc ", max_size=20), min_size=4, max_size=4),
)
def test_texts_with_long_common_substring_share_fingerprint(substring, padding):
    fingerprints, row_indices, _ = winnow(
        split_alphanumeric(
            pa.array([substring.join(padding[:2]), substring.join(padding[2:])])
        ),
        LicenseScanConfig(),
    )
    assert set(fingerprints[row_indices == 0]) & set(fingerprints[row_indices == 1])


@pytest.mark.parametrize(
    "template", STANDARD_TEMPLATES, ids=lambda template: " ".join(template[:2])
)
def test_each_template_matches_itself(template):
    prefix = f"{random_text(1, 30)} déjà 語. "
    (match,) = matches(f"{prefix}{template.text.upper()}\n{random_text(2, 30)}")
    assert (match["license_id"], match["kind"], match["coverage"]) == (*template[:2], 1)
    assert (match["start"], match["end"]) == (
        len(prefix),
        len(prefix + template.text.rstrip(".")),
    )


@pytest.mark.parametrize(
    ("license_id", "end_of_opening", "end"),
    [
        ("MIT", "portions of the Software", "OTHER DEALINGS IN THE SOFTWARE"),
        ("ISC", "appear in all copies", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "with the distribution", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "prior written permission", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "by any means", "unlicense.org"),
    ],
)
def test_short_license_matches_in_full_and_opening_matches_as_excerpt(
    license_id, end_of_opening, end
):
    (text,) = (
        " ".join(template.text.split())
        for template in STANDARD_TEMPLATES
        if template[:2] == (license_id, "terms")
    )
    full_match, truncated_match, opening_match = matches(
        text, text[:-60], "".join(text.partition(end_of_opening)[:2])
    )
    assert {
        match["license_id"] for match in (full_match, truncated_match, opening_match)
    } == {license_id}
    assert (full_match["kind"], full_match["coverage"]) == ("terms", 1) and text[
        : full_match["end"]
    ].endswith(end)
    assert truncated_match["kind"] == "terms" and truncated_match["coverage"] < 1
    assert opening_match["kind"] == "excerpt"


def test_edits_reduce_coverage_and_split_spans():
    edited = MIT_TERMS.replace("any person", "any kind and careful person")
    edited = edited.replace("sublicense, ", "").replace("sell", "lend")
    (match,) = matches(edited)
    assert 0.95 < match["coverage"] < 1
    assert [edited[span["end"] :].split()[0] for span in match["spans"]] == [
        "kind",
        "lend",
        ".",
    ]


def test_fragments_do_not_match_even_across_adjacent_rows():
    assert (
        matches(
            MIT_TERMS[:200],
            MIT_TERMS[200:400],
            "All rights",
            "reserved",
            "under the sea",
        )
        == []
    )


def test_adjacent_occurrences_match_separately():
    assert [match["start"] for match in matches("All rights reserved. " * 3)] == [
        0,
        21,
        42,
    ]


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="at least 11"):
        TemplateIndex([Template("X", "notice", "a b")], LicenseScanConfig())


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (4, notice),
        (4, notice),
        (5, f"{random_text(5, 100_000)} {notice}"),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).select("doc_id", "license_id")
    assert to_multiset(result_df) == to_multiset(
        [(1, None), (2, None), (None, "MIT"), (4, "MIT"), (4, "MIT"), (5, "MIT")]
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_query_finds_all_substring_matches(spark, sample_folder):
    results = set(
        to_multiset(
            queries.license_matches(spark, sample_folder).select("doc_id", "license_id")
        )
    )
    docs = read_corpus_table(spark, sample_folder, "documents").collect()
    exact_matches = {
        (doc.doc_id, license_id)
        for doc in docs
        for license_id, _, text in STANDARD_TEMPLATES
        if text in doc.text
    }
    assert exact_matches and exact_matches <= results
    assert {doc_id for doc_id, _ in results} == {doc.doc_id for doc in docs}
