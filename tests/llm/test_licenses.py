import random
import re

import pytest

from gridwright.llm import queries
from gridwright.llm.license_expressions import RESTRICTION_SCORES, evaluate, to_postfix
from gridwright.llm.licenses import NOTICES, LicenseScanner, scan_licenses
from tests.helpers import plan_of, collect_sorted_tuples
from tests.llm.corpus import make_documents, make_edge_case_documents, table_rows

BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force(text, notices):
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in notices.items()]
    matches = [
        (start, label)
        for start in range(len(tokens))
        for words, label in phrases
        if tokens[start : start + len(words)] == words
    ]
    return len(tokens), sorted(matches)


def test_notices_match_brute_force():
    rng = random.Random(0)
    scanner = LicenseScanner(NOTICES)
    fragments = [
        *"CC cc by BY nc acc byé".split(),
        "all rights",
        "Reserved",
        "lesser",
        "general_public",
        "license",
    ]
    for _ in range(2000):
        text = "".join(
            rng.choice(fragments) + rng.choice([" ", "-", ".\n", "", "\xa0", "\0"])
            for _ in range(12)
        )
        n_words, notices, *_ = scanner.scan(text.encode())
        assert (
            n_words,
            sorted((word_index, label) for word_index, _, _, label in notices),
        ) == brute_force(text, NOTICES)


def test_operator_precedence():
    assert (
        " ".join(to_postfix("a OR b AND c WITH d OR e")) == "a b c d with and or e or"
    )
    assert " ".join(to_postfix("(a or b)AND((c)) is our choice")) == "a b or c and"


def test_random_expressions_match_tree_evaluation():
    rng = random.Random(0)
    license_labels = {
        "MIT": "mit",
        "GPL-3.0+": "gpl",
        "CC-BY-NC-4.0": "cc-by-nc",
        "Mitre": "unknown",
    }

    def generate_expression(depth, inside_and=False):
        if depth == 0 or rng.random() < 0.2:
            license_id = rng.choice(list(license_labels))
            return license_id, RESTRICTION_SCORES[license_labels[license_id]]
        is_and = rng.random() < 0.5
        (left, left_score), (right, right_score) = generate_expression(
            depth - 1, is_and
        ), generate_expression(depth - 1, is_and)
        if is_and:
            return f"{left} AND {right}", max(left_score, right_score)
        return f"({left} OR {right})" if inside_and else f"{left} OR {right}", min(
            left_score, right_score
        )

    for expression, expected_score in (generate_expression(4) for _ in range(500)):
        assert evaluate(expression).restriction == expected_score


def test_only_linking_exceptions_weaken_copyleft():
    assert evaluate("GPL-2.0-only WITH Classpath-exception-2.0") == (
        {"gpl"},
        RESTRICTION_SCORES["lgpl"],
    )
    assert evaluate("GPL-2.0-only WITH Font-exception-2.0") == (
        {"gpl"},
        RESTRICTION_SCORES["gpl"],
    )


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "(MIT", "()", "(MIT OR ISC) WITH x", "(" * 10_000],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)


def test_spdx_tags_and_restriction_scores(spark):
    texts = [
        "é /* SPDX-License-Identifier: MIT OR GPL-2.0 */\nAND more",
        "<!-- spdx-license-identifier: (MIT OR 0BSD) AND MPL-2.0 -->",
        "SPDX-License-Identifier: MIT OR\nSPDX-License-Identifier",
        "GNU Lesser General Public License",
        "CC BY-NC 4.0. Parts: all rights reserved.",
    ]
    result_df = scan_licenses(make_documents(spark, texts))
    assert collect_sorted_tuples(
        result_df, "doc_id", "tags.word", "tags.valid", "labels", "score"
    ) == [
        (0, (1,), (True,), ("gpl", "mit"), 0.1),
        (1, (0,), (True,), ("bsd", "mit", "mpl"), 0.4),
        (2, (0, 5), (False, False), ("unknown",), 0.9),
        (3, (), (), ("gpl", "lgpl"), 0.4),
        (4, (), (), ("cc-by", "cc-by-nc", "reserved"), 1.0),
    ]
    assert "Exchange" not in plan_of(result_df)


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = [tuple(row) for row in scan_licenses(docs).collect()]
    assert actual == [
        (doc.doc_id, brute_force(doc.text, {})[0], [], [], [], 0.0)
        for doc in docs.collect()
    ]


def test_license_report_query_matches_brute_force(spark, corpus_dir):
    report = {
        row.doc_id: row for row in queries.license_report(spark, corpus_dir).collect()
    }
    for doc in table_rows(corpus_dir, "documents"):
        n_words, matches = brute_force(doc["text"], BASE_NOTICES)
        starts, labels, row = (
            [start for start, _ in matches],
            sorted({label for _, label in matches}),
            report.pop(doc["doc_id"]),
        )
        assert row[1:5] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert not report
