"""License detection by diagonal voting, in pure Spark SQL.

Each rolling k-gram of a document is joined on its hash to the template k-grams, and votes for a *diagonal*: its
document position minus its template position. An exact copy of a template puts all its votes on one diagonal; inserted
or deleted words shift later votes to a nearby one. Nearby diagonals are merged into spans, and a span is a match if
its k-grams, verified word for word, cover enough of the template.

Only the votes are shuffled. Each includes the words of its k-gram, so verification does not have to reread the text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import SettingsError
from ledgercast.functions.sql import columns, case_when, literal, stack
from ledgercast.llm.corpus import select_texts
from ledgercast.llm.license_texts import TEMPLATES, LicenseTemplate
from ledgercast.llm.words import ALPHANUMERIC
from ledgercast.operators.partitioning import broadcast_if_small

NGRAM_SIZE = 4
MAX_DRIFT = 8


def license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``template`` index, ``label``, ``start``, ``end`` and ``coverage``.

    Words are runs of letters and digits, with A-Z lowercased. Word positions are zero-based and ``end`` is exclusive.
    ``coverage`` is the fraction of template words matched. If a template allows gaps, up to ``max_drift`` words may be
    inserted or deleted at any one position. Matches of different templates may overlap, and all are reported.

    Null and empty texts have no matches, and long texts are not truncated. Null ids, duplicate ids and extra columns
    are handled as in ``select_texts``. Empty input returns no rows.
    """
    template_table = _build_template_table(docs.sparkSession, templates)
    lengths = [row[0] for row in template_table.selectExpr("size(wording)").collect()]
    if min(*lengths, ngram_size) < 1:
        raise SettingsError("every template and every k-gram needs a word")
    # Templates shorter than a k-gram share one smaller k, so each document is hashed at most twice.
    min_size = min(*lengths, ngram_size)
    ngram_sizes = sorted({min_size, ngram_size})
    template_table = template_table.selectExpr(
        "*", f"IF(size(wording) < {ngram_size}, {min_size}, {ngram_size}) AS width"
    )
    template_ngrams = (
        _explode_ngrams(
            template_table.selectExpr("template", "width", "wording AS words"),
            ngram_sizes,
        )
        .filter("k = width")
        .selectExpr("gram", "template", "place AS template_place")
    )
    diagonals = (
        _explode_ngrams(
            select_texts(docs).selectExpr(
                "doc_id", f"{ALPHANUMERIC.sql('text')} AS words"
            ),
            ngram_sizes,
        )
        .join(broadcast_if_small(template_ngrams, sum(lengths)), "gram")
        .groupBy("doc_id", "template", *columns(diagonal="place - template_place"))
        .agg(
            *columns(
                votes="collect_list(struct(place, template_place, slice(words, place + 1, k) AS words))"
            )
        )
        .join(broadcast_if_small(template_table, sum(lengths)), "template")
    )
    return _verify_spans(_merge_adjacent_diagonals(diagonals, max_drift))


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Summarize license matches per ``doc_id``: ``n_words``, ordered ``spans``, sorted ``labels`` and ``score``.

    The score is the highest coverage of any match, or 0 if none. Edge cases are handled as in ``license_spans``.
    """
    texts = select_texts(docs)
    spans_by_doc = (
        license_spans(texts, templates)
        .groupBy("doc_id")
        .agg(
            *columns(
                spans="sort_array(collect_list(struct(start, end, template, label, coverage)))"
            )
        )
    )
    return (
        texts.selectExpr("doc_id", f"{ALPHANUMERIC.count_sql('text')} AS n_words")
        .join(spans_by_doc, "doc_id", "left")
        .selectExpr("doc_id", "n_words", "coalesce(spans, array()) AS spans")
        .selectExpr(
            "*",
            "sort_array(array_distinct(spans.label)) AS labels",
            "coalesce(array_max(spans.coverage), 0D) AS score",
        )
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not templates:
        raise SettingsError("a license scan needs a template")
    rows = (
        map(literal, (i, template.label, template.min_percent, template.text))
        for i, template in enumerate(templates)
    )
    df = spark.sql(f"SELECT {stack(rows, 'template', 'label', 'min_percent', 'text')}")
    return df.selectExpr("* EXCEPT (text)", f"{ALPHANUMERIC.sql('text')} AS wording")


def _explode_ngrams(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per k-gram, with its position ``place``, size ``k`` and hash ``gram``."""
    hash_cases = (
        (
            f"k = {k}",
            f"xxhash64({', '.join(f'get(words, place + {i})' for i in range(k))})",
        )
        for k in sizes
    )
    # posexplode_outer stops Spark from inferring a filter that would split every text a second time.
    return (
        df.selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .selectExpr("*", f"explode(array({', '.join(map(str, sizes))})) AS k")
        .filter("place + k <= size(words)")
        .selectExpr("*", f"{case_when(hash_cases, otherwise='0L')} AS gram")
    )


def _merge_adjacent_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into spans, capping drift at half the template length to keep consecutive copies apart."""
    window = "OVER (PARTITION BY doc_id, template ORDER BY diagonal)"
    allowed_drift = f"IF(min_percent < 100, least({max_drift}, size(wording) DIV 2), 0)"
    return (
        diagonals.selectExpr(
            "*", f"diagonal - lag(diagonal) {window} > {allowed_drift} AS apart"
        )
        .selectExpr("*", f"count_if(apart) {window} AS span")
        .groupBy("doc_id", "template", "span", "label", "min_percent", "width")
        .agg(*columns(wording="first(wording)", votes="flatten(collect_list(votes))"))
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    verified_votes = "filter(votes, vote -> vote.words = slice(wording, vote.template_place + 1, width))"
    covered_positions = (
        "transform(votes.template_place, first -> sequence(first, first + width - 1))"
    )
    return (
        spans.selectExpr("* EXCEPT (votes)", f"{verified_votes} AS votes")
        .selectExpr(
            "*", f"size(array_distinct(flatten({covered_positions}))) AS covered"
        )
        .filter("covered > 0 AND 100 * covered >= min_percent * size(wording)")
        .selectExpr(
            "doc_id",
            "template",
            "label",
            "bigint(array_min(votes.place)) AS start",
            "bigint(array_max(votes.place) + width) AS end",
            "covered / size(wording) AS coverage",
        )
    )
