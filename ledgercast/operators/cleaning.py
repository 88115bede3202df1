"""Parse, validate and deduplicate an all-string table in a single aggregation.

A ``TableSpec`` defines how each raw column is parsed. ``validate_rows`` returns one row per key, with the typed values
and a rejection ``reason`` that is null for valid rows:

* exact duplicates are collapsed into one row;
* rows that share a key but differ are all rejected, since there is no way to tell which is correct;
* rows with a malformed key, an unparseable value or a missing required value are rejected.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgercast.functions import ids, text
from ledgercast.functions.sql import columns, case_when, literal, sql_literals, stack
from ledgercast.operators.partitioning import (
    broadcast_if_small,
    prefilter_by_keys,
    split_duplicate_candidates,
)
from ledgercast.sources.scratch import materialize

BAD_KEY = "bad_key"
CONFLICTING_KEY = "conflicting_key"
UNKNOWN_CODE = "unknown_code"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
BAD_ID = "bad_id"
_PARSE_FAILURE_CONDITIONS = {
    UNKNOWN_CODE: "{} = 0",
    BAD_NUMBER: "isnan({})",
    BAD_DATE: "{} IS NULL",
    BAD_ID: "{} IS NULL",
}


@dataclass(frozen=True)
class Field:
    """Mapping from the raw column ``source`` to the typed column ``name``.

    ``parsed`` may be a compact encoding, such as a code's index, which ``present`` decodes into the final value after
    the shuffle. ``problem`` is the error code reported when parsing fails.
    """

    source: str
    name: str
    parsed: str
    problem: str | None = None
    required: bool = False
    present: Callable[[str], str] = str

    def is_unreadable(self, value: str) -> str:
        """Return a SQL condition that is true when the parsed ``value`` indicates a parse failure."""
        return _PARSE_FAILURE_CONDITIONS[self.problem].format(value)

    def rejects(self, value: str) -> str:
        """Return a SQL condition that is true when the parsed ``value`` makes its row invalid."""
        return self.is_unreadable(value) + (
            f" OR {value} IS NULL" if self.required else ""
        )


def verbatim_field(source: str, name: str | None = None) -> Field:
    """Define a string field that is passed through unchanged."""
    return Field(source, name or source, source)


def optional_text_field(source: str) -> Field:
    """Define a trimmed string field whose placeholder values become null."""
    return Field(source, source, text.blank_to_null(source))


def id_field(source: str) -> Field:
    """Define a foreign key field that must be a well-formed id."""
    return Field(
        source,
        source,
        f"IF({ids.is_valid_id(source)}, {ids.encode_id(source)}, NULL)",
        BAD_ID,
        True,
        ids.unpack_id,
    )


def code_field(
    source: str,
    labels: Mapping[str, str],
    name: str | None = None,
    required: bool = False,
) -> Field:
    """Define a field that maps codes to labels. A code missing from ``labels`` is invalid rather than null."""
    parsed = text.code_index(source, list(labels))
    label_array = f"array(NULL, {sql_literals(labels.values())})"
    return Field(
        source,
        name or source,
        parsed,
        UNKNOWN_CODE,
        required,
        lambda index: f"get({label_array}, {index})",
    )


def number(
    source: str, name: str | None = None, whole: bool = False, required: bool = False
) -> Field:
    """Define a numeric field, cast to bigint if ``whole`` is set."""
    output_cast = "try_cast({} AS bigint)".format if whole else str
    return Field(
        source,
        name or source,
        text.to_number(source, whole),
        BAD_NUMBER,
        required,
        output_cast,
    )


def date(
    source: str, name: str | None = None, parser: Callable[[str], str] = text.to_date
) -> Field:
    """Define a date field, which is always required."""
    return Field(source, name or source, parser(source), BAD_DATE, required=True)


@dataclass(frozen=True)
class TableSpec:
    """A raw table's key column and the field definitions for its other columns."""

    key: str
    fields: tuple[Field, ...]

    @property
    def fingerprint(self) -> str:
        """SQL for a 64-bit hash of a raw row. Hashes are only compared within a key, never across the table."""
        sources = dict.fromkeys(field.source for field in self.fields)
        return f"xxhash64({', '.join(f'{source}, isnull({source})' for source in sources)})"


def validate_rows(raw_df: DataFrame, spec: TableSpec, large: bool = False) -> DataFrame:
    """Return one row per raw key, with the key, the typed fields, ``fingerprint`` and the rejection ``reason``.

    Values are parsed before the shuffle and deduplicated by key with a plain aggregation, so any number of duplicates,
    or of rows sharing a blank key, is combined map-side. Validation runs after the shuffle, so plans that select
    different result columns can still reuse it.

    Set ``large`` for a stored table that may be large: keys are scanned first and only possible duplicates are
    aggregated. Rows with unique keys would just make the aggregation spill and be shuffled needlessly.
    """
    fields = {f"_{field.name}": field for field in spec.fields}
    reject_conditions = {
        BAD_KEY: "_sound_key IS NOT TRUE",
        CONFLICTING_KEY: "_conflicting",
        **{
            f"{field.problem}:{field.source}": field.rejects(alias)
            for alias, field in fields.items()
            if field.problem
        },
    }
    reason = case_when(
        (condition, literal(name)) for name, condition in reject_conditions.items()
    )
    parse_exprs = {alias: field.parsed for alias, field in fields.items()} | {
        "_sound_key": ids.is_valid_id(spec.key)
    }
    typed_cols = [spec.key, *columns(parse_exprs, fingerprint=spec.fingerprint)]
    duplicate_candidates, unique_df = (
        split_duplicate_candidates(raw_df, spec.key) if large else (raw_df, None)
    )
    deduped = (
        duplicate_candidates.select(*typed_cols)
        .groupBy(spec.key)
        .agg(
            *columns({alias: f"max({alias})" for alias in parse_exprs}),
            *columns(
                fingerprint="min(fingerprint)",
                _conflicting="min(fingerprint) != max(fingerprint)",
            ),
        )
    )
    if unique_df is not None:
        # Always false, but unlike a literal it blocks filter pushdown, which would parse every value again.
        deduped = deduped.unionByName(
            unique_df.select(
                *typed_cols, *columns(_conflicting="spark_partition_id() < 0")
            )
        )
    return deduped.selectExpr(
        spec.key,
        *(f"{field.present(alias)} AS {field.name}" for alias, field in fields.items()),
        "fingerprint",
        f"{reason} AS reason",
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows from ``validate_rows`` that have no rejection reason."""
    return validated_df.filter("reason IS NULL").drop("reason", "fingerprint")


def mark_rejected(validated_df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Assign the first matching rejection reason to rows that are still valid."""
    new_reason = case_when(
        (condition, literal(reason)) for reason, condition in conditions.items()
    )
    return validated_df.selectExpr(
        "* EXCEPT (reason)", f"coalesce(reason, {new_reason}) AS reason"
    )


def filter_valid_keys(validated_df: DataFrame) -> DataFrame:
    """Keep rows whose key is a well-formed id, and therefore short and non-null."""
    return validated_df.filter(f"NOT reason <=> {literal(BAD_KEY)}")


def get_rejected_rows(
    raw_df: DataFrame, validated_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the distinct raw rows of rejected keys: ``key``, ``reason``, ``fingerprint`` and the JSON ``record``.

    If there are too many rejected ids to broadcast, the table is prefiltered by them to avoid a second full shuffle.
    """
    reasons = materialize(
        filter_valid_keys(validated_df)
        .filter("reason IS NOT NULL")
        .select(spec.key, "reason")
    )
    lookup = broadcast_if_small(reasons, reasons.count())
    if lookup is reasons:
        candidates, _ = prefilter_by_keys(
            raw_df.filter(ids.is_valid_id(spec.key)), reasons, [spec.key]
        )
        raw_df = candidates.union(
            raw_df.filter(f"{ids.is_valid_id(spec.key)} IS NOT TRUE")
        )
    reason = f"IF({ids.is_valid_id(spec.key)}, reason, {literal(BAD_KEY)})"
    return (
        raw_df.join(lookup, spec.key, "left")
        .filter(f"{reason} IS NOT NULL")
        .select(
            *columns(key=spec.key, reason=reason, fingerprint=spec.fingerprint),
            *columns(record=f"to_json(struct({', '.join(raw_df.columns)}))"),
        )
        .distinct()
    )


def find_invalid_values(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per unparseable code, number or date: ``column_name``, ``raw_value`` and ``problem``."""
    checked_fields = [
        field
        for field in spec.fields
        if field.problem in (UNKNOWN_CODE, BAD_NUMBER, BAD_DATE)
    ]
    invalid_value_exprs = {
        field.source: f"IF({field.is_unreadable(field.parsed)}, coalesce({field.source}, ''), NULL)"
        for field in checked_fields
    }
    stack_rows = [
        (literal(field.source), field.source, literal(field.problem))
        for field in checked_fields
    ]
    return (
        raw_df.select(*columns(invalid_value_exprs))
        .selectExpr(stack(stack_rows, "column_name", "raw_value", "problem"))
        .filter("raw_value IS NOT NULL")
    )
