import pytest

from ledgercast.errors import SettingsError
from ledgercast.llm.license_texts import NOTICES, LicenseTemplate
from ledgercast.llm.licenses import license_spans, scan_licenses
from tests.compare import assert_rows
from tests.llm.corpora import collect_by_id, documents


def test_finds_every_contiguous_license_name_match(spark):
    texts = {
        1: "MIT-license, mit\nLICENSE; GNU Lesser General_Public License",
        2: "mit the license, submit license",
    }
    texts |= {
        3: "general public x public license general public",
        4: "mit",
        5: "license",
    }
    expected = [(1, "mit", 0, 2), (1, "mit", 2, 4), (1, "lgpl", 5, 9), (1, "gpl", 6, 9)]
    assert_rows(
        license_spans(documents(spark, texts)).select(
            "doc_id", "label", "start", "end"
        ),
        expected,
    )


def test_merges_only_nearby_alignment_diagonals(spark):
    words = [f"w{n}" for n in range(30)]
    texts = {
        1: ["x", *words[:10], "added", "words", *words[10:20], *words[23:]],
        2: words + words,
        3: words[:15] + ["gap"] * 9 + words[15:],
        4: words[:21],
        5: words[:20],
    }
    docs = documents(spark, {doc_id: " ".join(text) for doc_id, text in texts.items()})
    spans_df = license_spans(
        docs, [LicenseTemplate("made-up", " ".join(words), 70)]
    ).select("doc_id", "start", "end", "coverage")
    assert_rows(
        spans_df, [(1, 1, 30, 0.9), (2, 0, 30, 1.0), (2, 30, 60, 1.0), (4, 0, 21, 0.7)]
    )


def test_detects_notice_without_license_name(spark):
    bsd_notice = next(notice.text for notice in NOTICES if notice.label == "bsd")
    comment_block = " * " + bsd_notice.replace("binary", "object").replace(",", "\n *")
    rows_by_id = collect_by_id(
        scan_licenses(documents(spark, {1: comment_block, 2: None}))
    )
    assert rows_by_id[1].labels == ["bsd"] and 0.9 < rows_by_id[1].score < 1
    assert rows_by_id[2] == (2, 0, [], [], 0.0)


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("empty", "--")]])
def test_rejects_empty_templates(spark, templates):
    with pytest.raises(SettingsError):
        license_spans(documents(spark, {}), templates)
