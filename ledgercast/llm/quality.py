"""Document quality rules with failures recorded as a bitmask, in pure Spark SQL.

Texts are scanned once. The results table stores each document's metrics and one bit per failed rule, so applying a
policy or measuring a rule's impact takes only bitwise operations on that small table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgercast.errors import SettingsError
from ledgercast.functions.sql import columns, literal, stack
from ledgercast.llm.corpus import store, select_texts
from ledgercast.llm.words import VERBATIM, WHITESPACE

REPEAT_WINDOW = 3

# SQL expressions over ``text``, its ``words``, its non-blank ``lines`` and its sorted n-gram ``windows``.
MEASUREMENTS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_bullet_lines": r"size(filter(lines, line -> line RLIKE r'^\s*+[-*•‣◦]\s'))",
    "n_cut_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
    "n_non_letters": rf"regexp_count(text, r'[^a-z{WHITESPACE}\p{{L}}\p{{M}}]')",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_repeat_words": f"""size(array_distinct(flatten(transform(
        filter(windows, (one, at) -> one.gram = get(windows, at - 1).gram OR one.gram = get(windows, at + 1).gram),
        one -> sequence(one.start, one.start + {REPEAT_WINDOW - 1})))))""",
}

# Failure condition for each rule. A rule's position here is its bit index, so new rules must go at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_cut_lines > 30 * n_lines",
    "few_letters": "100 * n_non_letters > 30 * word_chars",
    "shouting": "100 * n_capitals > 50 * word_chars",
}


def rule_bitmask(rules: Sequence[str]) -> int:
    """Return the bitmask for the named rules."""
    if unknown := sorted(set(rules) - RULES.keys()):
        raise SettingsError(f"unknown quality rules: {', '.join(unknown)}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A document is kept if it fails none of the ``strict`` rules and at most ``allowance`` of the ``lenient`` ones."""

    version: int
    strict: tuple[str, ...]
    lenient: tuple[str, ...] = ()
    allowance: int = 1

    def keeps(self, bitmask: str = "failed") -> str:
        """Return a SQL predicate that is true if the failure bitmask satisfies this policy."""
        within_allowance = (
            f"bit_count({bitmask} & {rule_bitmask(self.lenient)}) <= {self.allowance}"
        )
        return f"(({bitmask} & {rule_bitmask(self.strict)}) = 0 AND {within_allowance})"


MINIMAL_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    strict=(
        *MINIMAL_POLICY.strict,
        "symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
    lenient=("repeated_lines", "bullet_list", "teasers"),
)


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Compute and materialize, per ``doc_id``, all ``MEASUREMENTS`` and the bitmask ``failed`` of violated ``RULES``.

    Words are split on whitespace. ``n_repeat_words`` counts the words covered by trigrams that occur more than once in
    the text; sorting the trigrams within the row finds them without a shuffle. A value exactly at a threshold passes.

    A null or empty text has 0 for every metric and fails as too short. Long texts are not truncated. Null ids,
    duplicate ids and extra columns are handled as in ``select_texts``. Empty input returns no rows.
    """
    n_windows = f"greatest(size(words) - {REPEAT_WINDOW - 1}, 0)"
    word_slices = ", ".join(
        f"slice(words, {offset + 1}, {n_windows})" for offset in range(REPEAT_WINDOW)
    )
    bitmask_sql = " | ".join(
        f"IF({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    lines = f"filter(split(text, '\\n'), line -> line RLIKE r'[^{WHITESPACE}]')"
    return store(
        select_texts(docs)
        .selectExpr("*", f"{VERBATIM.sql('text')} AS words")
        .selectExpr(
            "*",
            f"arrays_zip({word_slices}) AS gram",
            f"slice(sequence(0, size(words)), 1, {n_windows}) AS start",
        )
        .selectExpr(
            "doc_id",
            "text",
            "words",
            "sort_array(arrays_zip(gram, start)) AS windows",
            f"{lines} AS lines",
        )
        .select(
            "doc_id",
            *columns({name: f"bigint({sql})" for name, sql in MEASUREMENTS.items()}),
        )
        .selectExpr("*", f"{bitmask_sql} AS failed")
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``policy_version``, the policy's ``kept`` flag, and the names of all failed rules as ``reasons``."""
    rule_names = ", ".join(
        f"IF(bit_get(failed, {bit}) = 1, {literal(rule)}, NULL)"
        for bit, rule in enumerate(RULES)
    )
    reasons = f"array_compact(array({rule_names}))"
    policy_columns = {
        "policy_version": str(policy.version),
        "kept": policy.keeps(),
        "reasons": reasons,
    }
    return rule_results.drop(*policy_columns).select("*", *columns(policy_columns))


def compute_rule_ablations(
    rule_results: DataFrame,
    policies: Sequence[QualityPolicy] = (MINIMAL_POLICY, STANDARD_POLICY),
) -> DataFrame:
    """Measure how much data each policy would recover by disabling its rules one at a time.

    Per ``policy_version`` and ``rule``, counts the documents ``failing`` the rule, those ``kept`` by the policy, and
    the ``regained`` documents and ``regained_words`` with the rule disabled. Empty input returns no rows.
    """
    cases = (
        (
            str(policy.version),
            literal(rule),
            f"(failed & {mask}) <> 0",
            policy.keeps(),
            policy.keeps(f"failed & ~{mask}"),
        )
        for policy in policies
        for rule, mask in (
            (rule, rule_bitmask([rule])) for rule in (*policy.strict, *policy.lenient)
        )
    )
    aggregates = columns(
        failing="sum(IF(fails, docs, 0))",
        kept="sum(IF(keeps, docs, 0))",
        regained="sum(IF(would_keep AND NOT keeps, docs, 0))",
        regained_words="sum(IF(would_keep AND NOT keeps, words, 0))",
    )
    return (
        rule_results.groupBy("failed")
        .agg(*columns(docs="count(*)", words="sum(n_words)"))
        .selectExpr(
            "docs",
            "words",
            stack(cases, "policy_version", "rule", "fails", "keeps", "would_keep"),
        )
        .groupBy("policy_version", "rule")
        .agg(*aggregates)
    )
