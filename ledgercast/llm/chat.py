"""Chat formatting from event logs, in pure Spark SQL.

An event log has the columns ``conv_id``, ``seq`` (an increasing integer within a conversation), ``message_id``,
``kind``, ``role`` and ``text``. The event kinds are:

* ``message`` creates a message with its initial text;
* ``delta`` appends streamed text to it;
* ``edit`` and ``regenerate`` overwrite its text, and further deltas may follow;
* ``delete`` removes it, unless a later ``message``, ``edit`` or ``regenerate`` restores it.

Logs are partitioned by conversation, so message reconstruction and rendering share a single shuffle. To handle skew,
an upfront count identifies conversations with many events. These are partitioned further, by message and then by
``seq`` range, so a very large conversation is reconstructed and rendered across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgercast.functions.sql import columns, literal, sql_literals
from ledgercast.llm.corpus import split_by_group_size

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EVENTS_PER_PART = 4096


def escape(text: str) -> str:
    r"""Build an expression that adds one backslash to every ``<|``, ``<\|``, ``<\\|`` and so on in ``text``.

    This escapes all special tokens and leaves other text unchanged. ``unescape`` is the exact inverse.
    """
    return rf"regexp_replace({text}, r'<(\\*\|)', r'<\\$1')"


def unescape(text: str) -> str:
    """Build an expression that reverses ``escape``."""
    return rf"regexp_replace({text}, r'<\\(\\*\|)', r'<$1')"


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log with one message per row.

    Rows that share a turn number, including exact duplicates, are all kept and ordered by role and text. Only those
    rows are shuffled.
    """
    turns_df = turns.selectExpr(
        "conv_id", "turn", "string(role) AS role", "string(text) AS text"
    )
    unique_df, tied_df = split_by_group_size(turns_df, ["conv_id", "turn"], 1)
    row_num = "row_number() OVER (PARTITION BY conv_id, turn ORDER BY role NULLS LAST, coalesce(text, ''))"
    return (
        unique_df.selectExpr("*", "1 AS place")
        .union(tied_df.selectExpr("*", f"{row_num} AS place"))
        .selectExpr(
            "conv_id",
            "turn AS seq",
            "struct(turn, place) AS message_id",
            "'message' AS kind",
            "role",
            "text",
        )
    )


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Replay a log into final messages: ``conv_id``, ``message_id``, the first event's ``seq``, ``role`` and ``text``.

    Events are deduplicated. Ties on ``seq`` are ordered by action (replace, append, delete) and then by text; a null
    ``seq`` sorts last. Unknown and null kinds are ignored. Null text is treated as empty, as is the role if no event
    sets one. Null ids are grouped like any other id. Extra columns are ignored, and empty input produces empty
    output.
    """
    action = "CASE WHEN kind IN ('message', 'edit', 'regenerate') THEN 0 WHEN kind = 'delta' THEN 1 ELSE 2 END"
    event = f"""struct(
        seq IS NULL AS unplaced, seq, {action} AS action, coalesce(string(text), '') AS text, string(role) AS role
    )"""
    # The final text depends only on the last non-delta event and the deltas after it.
    base_index = "greatest(array_max(transform(log, (event, place) -> IF(event.action = 1, 0, place))), 0)"
    return (
        events.filter("kind IN ('message', 'delta', 'edit', 'regenerate', 'delete')")
        .groupBy("conv_id", "message_id")
        .agg(*columns(log=f"sort_array(collect_set({event}))"))
        .selectExpr("*", f"slice(log, {base_index} + 1, size(log)) AS standing")
        .filter("standing[0].action <> 2")
        .selectExpr(
            "conv_id",
            "message_id",
            "log[0].seq AS seq",
            "coalesce(get(array_compact(log.role), 0), '') AS role",
            "array_join(standing.text, '') AS text",
        )
    )


def render_chatml(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_events: int | None = EVENTS_PER_PART,
) -> DataFrame:
    """Render the output of ``reconstruct_messages`` as ChatML.

    Returns ``conv_id``, ``part``, ``text``, ``loss_mask`` and ``undivided``. Concatenating a conversation's parts in
    order gives its full text. Each part holds the messages created within one range of ``part_events`` sequence
    numbers; with ``None``, each conversation is a single part 0, flagged as ``undivided``. The loss mask lists the
    zero-based ``start`` and the ``length``, in code points within the part, of each message body from ``loss_roles``.

    Text is escaped and never truncated, and roles are URL-encoded. Ties on ``seq`` are ordered by message id, and a
    null ``seq`` sorts last.
    """
    is_single_part = part_events is None
    part_id = (
        "0L"
        if is_single_part
        else f"coalesce(bigint(seq) DIV {part_events}, {2**63 - 1})"
    )
    turns_df = messages.selectExpr(
        "conv_id",
        f"{part_id} AS part",
        "struct(seq IS NULL AS unplaced, seq, message_id) AS place",
        f"role IN ({sql_literals([*loss_roles, None])}) AS learnt",
        f"concat({literal(TURN_START)}, url_encode(role), '\\n') AS header",
        f"{escape('text')} AS body",
    ).selectExpr("*", f"concat(header, body, {literal(TURN_END)}) AS turn")
    end_offset = "sum(length(turn)) OVER (PARTITION BY conv_id, part ORDER BY place ROWS UNBOUNDED PRECEDING)"
    span = (
        f"struct(end - {len(TURN_END)} - length(body) AS start, length(body) AS length)"
    )
    aggregations = columns(
        text="array_join(sort_array(collect_list(struct(end, turn))).turn, '')",
        loss_mask=f"sort_array(collect_list({span}) FILTER (WHERE learnt))",
    )
    parts_df = (
        turns_df.selectExpr("*", f"{end_offset} AS end")
        .groupBy("conv_id", "part")
        .agg(*aggregations)
    )
    return parts_df.selectExpr("*", f"{literal(is_single_part)} AS undivided")


def format_chats(
    events: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_events: int = EVENTS_PER_PART,
) -> DataFrame:
    """Render a log's final messages as ChatML, splitting only conversations with more than ``part_events`` events.

    See ``reconstruct_messages`` and ``render_chatml`` for edge-case handling.
    """
    short_chats_df, long_chats_df = split_by_group_size(
        events, ["conv_id"], part_events
    )
    unsplit_df = render_chatml(
        reconstruct_messages(short_chats_df.repartition("conv_id")),
        loss_roles,
        part_events=None,
    )
    return unsplit_df.union(
        render_chatml(reconstruct_messages(long_chats_df), loss_roles, part_events)
    )


def parse_chatml(formatted: DataFrame) -> DataFrame:
    """Parse rendered parts into unescaped ``turns`` and loss span texts (``learnt``), using only the text and mask."""
    raw_turns = rf"slice(split(text, r'\Q{TURN_START}\E'), 2, length(text))"
    body = f"substring(turn, instr(turn, '\\n') + 1, length(turn) - instr(turn, '\\n') - {len(TURN_END)})"
    turn = f"struct(url_decode(substring_index(turn, '\\n', 1)) AS role, {unescape(body)} AS text)"
    return formatted.selectExpr(
        "conv_id",
        "part",
        "undivided",
        "text",
        f"transform({raw_turns}, turn -> {turn}) AS turns",
        f"transform(loss_mask, span -> {unescape('substring(text, span.start + 1, span.length)')}) AS learnt",
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the ``parse_chatml`` output, for comparing exports.

    Partial SHA-256 digests cannot be merged, so unlike formatting, this requires each conversation to fit in one row.
    """
    parts_df = parse_chatml(formatted).selectExpr(
        "conv_id",
        "part",
        "undivided",
        "bigint(size(turns)) AS n_turns",
        "bigint(length(text)) AS formatted_chars",
        "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '') AS said",
        "array_join(learnt, '') AS learnt",
    )
    aggregations = {
        "n_turns": "sum(n_turns)",
        "formatted_chars": "sum(formatted_chars)",
        "said": "array_join(sort_array(collect_list(struct(part, said))).said, '')",
        "learnt": "array_join(sort_array(collect_list(struct(part, learnt))).learnt, '')",
    }
    return (
        parts_df.filter("undivided")
        .select("conv_id", *aggregations)
        .union(
            parts_df.filter("NOT undivided")
            .groupBy("conv_id")
            .agg(*columns(aggregations))
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(said, 256) AS turns_sha256",
            "bigint(length(learnt)) AS loss_chars",
            "sha2(learnt, 256) AS loss_sha256",
            "formatted_chars",
        )
    )
