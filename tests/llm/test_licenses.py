import random
import re
from collections import Counter

from runtally.llm import licenses
from runtally.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from runtally.llm.licenses import scan_licenses
from runtally.llm.queries import document_licenses
from tests.llm.support import make_documents_df, replace_words, generate_text
from tests.support import sorted_rows


def ascii_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def matches(docs, templates, threshold):
    """Yield matches by brute force, comparing every template with every word position or block."""
    for doc_id, text in docs:
        doc_words = ascii_words(text)
        for template_id, template in enumerate(templates):
            template_words = ascii_words(template.text)
            stride = 1 << (len(template_words) - 1).bit_length()
            step, length = (
                (1, len(template_words)) if template.phrase else (stride, 2 * stride)
            )
            for start in range(0, len(doc_words), step):
                block = doc_words[start : start + length]
                containment = len(set(block) & set(template_words)) / len(
                    set(template_words)
                )
                if (
                    block == template_words
                    if template.phrase
                    else containment >= threshold
                ):
                    yield doc_id, template_id, template.label, template.phrase, start, start + len(
                        block
                    ), containment


def test_filtered_scan_matches_brute_force(spark):
    rng = random.Random(0)
    letters = "aaaabbbccdefghijklmn"
    templates = [
        Template(f"t{n}", " ".join(rng.choices(letters, k=2 + n)), n < 3)
        for n in range(14)
    ]
    docs = [
        (n, " ".join(rng.choices(letters, k=rng.randint(1, 90)))) for n in range(30)
    ]
    expected = sorted(matches(docs, templates, 0.8))
    assert len(expected) > 100
    assert (
        sorted_rows(scan_licenses(make_documents_df(spark, docs), templates).matches)
        == expected
    )


def test_report_handles_edge_cases(spark, tmp_path):
    mit_notice = next(
        template.text for template in NOTICE_TEMPLATES if template.label == "mit"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "CC-BY-NC, cc by; MIT\nLicense. By CC license mit é cc byé"),
        (4, f"{generate_text(1, 100_000)} GNU General Public License"),
        (5, f"{generate_text(2, 45)} {replace_words(mit_notice, {3, 9})}"),
        (6, "Apache License"),
        (6, "Apache License"),
        (
            7,
            "m\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}t license, the wor\N{KELVIN SIGN}",
        ),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = sorted_rows(document_licenses(spark, str(tmp_path)))
    assert [row[:-1] for row in report] == [
        (1, 0, 0, None, None, "", ""),
        (2, 0, 0, None, None, "", ""),
        (3, 14, 3, 0, 5, "cc-by,mit", "cc-by,cc-by-nc,mit"),
        (4, 100_004, 1, 100_000, 100_000, "gpl", "gpl"),
        (5, 45 + len(ascii_words(mit_notice)), 0, None, None, "", "mit"),
        (6, 2, 1, 0, 0, "apache", "apache"),
        (6, 2, 1, 0, 0, "apache", "apache"),
        (7, 4, 0, None, None, "", ""),
    ]
    assert [row[-1] for row in report[:4]] == [0.0, 0.0, 1.0, 1.0] and 0.8 <= report[4][
        -1
    ] < 1


def test_report_ignores_scattered_words_and_keeps_matches_for_duplicate_ids(
    spark, tmp_path
):
    rows = [
        (None, "MIT License. All rights reserved."),
        (1, "Sent by Ann, cc Bob at NC office"),
        (2, "Tables were reserved for all civil rights groups"),
        (3, "CC0 1.0 Universal"),
        (3, "the MIT License"),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = document_licenses(spark, str(tmp_path))
    assert sorted_rows(
        report.select("doc_id", "n_words", "n_base", "base_labels", "labels")
    ) == [
        (None, 5, 1, "mit", "all-rights-reserved,mit"),
        (1, 8, 0, "", ""),
        (2, 8, 0, "", ""),
        (3, 3, 1, "mit", "cc0,mit"),
        (3, 4, 1, "mit", "cc0,mit"),
    ]


def test_word_pattern_lists_separators_without_ranges():
    assert re.fullmatch(r"\[\^(\\x[0-9A-F]{2})+\]\+", licenses._WORD_PATTERN)


def test_only_non_alphanumeric_ascii_characters_separate_words(spark):
    code_points = [*range(0x180), 0x2028, 0x212A, 0x3000, 0xFFFD, 0x1F600]
    docs = [(code, f"{chr(code)}.MIT{chr(code)}License") for code in code_points] + [
        (None, None),
        (-1, ""),
    ] * 2
    scan = scan_licenses(make_documents_df(spark, docs), NAME_TEMPLATES)
    assert Counter(sorted_rows(scan.word_counts)) == Counter(
        (n, len(ascii_words(text))) for n, text in docs
    )
    assert sorted_rows(scan.matches) == sorted(matches(docs, NAME_TEMPLATES, 0.8))


def test_handles_empty_table(spark):
    assert all(
        df.isEmpty()
        for df in scan_licenses(make_documents_df(spark, []), NAME_TEMPLATES)
    )
