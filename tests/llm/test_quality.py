from collections import Counter
from dataclasses import replace

import pytest

from ledgercast.errors import SettingsError
from ledgercast.llm.quality import (
    MINIMAL_POLICY,
    STANDARD_POLICY,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    evaluate_quality_rules,
)
from tests.compare import assert_rows
from tests.llm.corpora import collect_by_id, documents, random_words

LINES = [" ".join(random_words(seed, 10)) for seed in range(8)]
TEXTS = {
    (): "\n".join(LINES),
    ("too_short",): " ".join(random_words(1, 49)),
    ("repeated_phrases",): " ".join(LINES + LINES),
    ("symbols",): " ".join(f"#{word}" for word in random_words(1, 60)),
    ("odd_word_length",): " ".join(word * 4 for word in random_words(1, 60)),
    ("repeated_lines",): "\n".join(f"{line}\nmore\nmore" for line in LINES),
    ("bullet_list",): "\n".join(f"- {line}" for line in LINES),
    ("teasers",): "\n".join(f"{line}…" for line in LINES),
    ("bullet_list", "teasers"): "\n".join(f"• {line}..." for line in LINES),
    ("few_letters",): " ".join(str(1000 + n) for n in range(60)),
    ("shouting",): "\n".join(LINES).upper(),
    ("too_short", "shouting"): "HELLO THERE",
}


@pytest.fixture(scope="module")
def ledger(spark):
    return evaluate_quality_rules(documents(spark, dict(enumerate(TEXTS.values()))))


def test_rules_set_distinct_failure_bits_and_policy_determines_verdict(ledger):
    verdicts = collect_by_id(apply_policy(apply_policy(ledger, MINIMAL_POLICY)))
    assert [tuple(verdicts[n].reasons) for n in range(len(TEXTS))] == list(TEXTS)
    tolerated_failures = {tuple(row.reasons) for row in verdicts.values() if row.kept}
    assert tolerated_failures == {
        (),
        ("repeated_lines",),
        ("bullet_list",),
        ("teasers",),
    }


def test_ablations_match_applying_policy_without_each_rule(ledger):
    def count_retained(policy):
        return (
            apply_policy(ledger, policy)
            .filter("kept")
            .selectExpr("count(*)", "sum(n_words)")
            .first()
        )

    (baseline_docs, baseline_words), expected = count_retained(STANDARD_POLICY), []
    for rule in (*STANDARD_POLICY.strict, *STANDARD_POLICY.lenient):
        strict, lenient = (
            tuple(set(rules) - {rule})
            for rules in (STANDARD_POLICY.strict, STANDARD_POLICY.lenient)
        )
        n_docs, n_words = count_retained(
            replace(STANDARD_POLICY, strict=strict, lenient=lenient)
        )
        expected.append(
            (
                2,
                rule,
                sum(rule in failed for failed in TEXTS),
                baseline_docs,
                n_docs - baseline_docs,
                n_words - baseline_words,
            )
        )
    assert_rows(compute_rule_ablations(ledger).filter("policy_version = 2"), expected)


def test_repetition_counts_match_brute_force(spark):
    texts = {
        n: " ".join(random_words(n, n, vocabulary=3)).replace(" a ", "\n")
        for n in range(40)
    }
    texts |= {40: "a a a", 41: "a a a a", 42: "x\n \n \nx\nx \n\n", 43: "ab c d a bc d"}
    expected = []
    for doc_id, text in texts.items():
        words = text.split()
        lines = [line for line in text.split("\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            n + offset
            for n, trigram in enumerate(trigrams)
            if Counter(trigrams)[trigram] > 1
            for offset in range(3)
        }
        expected.append((doc_id, len(repeated_positions), len(lines) - len(set(lines))))
    assert_rows(
        evaluate_quality_rules(documents(spark, texts)).select(
            "doc_id", "n_repeat_words", "n_dup_lines"
        ),
        expected,
    )


def test_rejects_policy_with_unknown_rule():
    with pytest.raises(SettingsError, match="sparkle"):
        QualityPolicy(3, ("sparkle",)).keeps()
