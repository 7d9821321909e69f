r"""Rebuild chat transcripts for training from event logs, using only built-in DataFrame functions.

An event has a ``conv_id``, the ``turn`` (position in the conversation) of the message it applies to, a sequence
number ``seq``, a ``role``, a ``text`` and a ``kind``:

- ``message``, ``edit`` and ``regenerate`` overwrite the message's current text;
- ``delta`` appends a streamed chunk;
- ``delete`` removes the message until a later event overwrites it.

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. In roles and texts, a ``<`` followed by zero or more
backslashes and a ``|`` is escaped with one extra backslash. This keeps control tokens out of the text, is
reversible, and leaves ordinary text unchanged. In roles, ``%`` and line feeds are also percent-encoded.

The log is shuffled once, by conversation and page of turns, so a huge conversation is never sorted in a single
task. Sorting, folding and rendering then operate on each page's array of events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmill.llm.workspace import Workspace
from churnmill.operators.keys import lookup_join
from churnmill.operators.ordered import OrderedGroups

START, END = "<|im_start|>", "<|im_end|>\n"
KINDS = ("message", "edit", "regenerate", "delete", "delta")
PAGE_TURNS = 256

_DELETE, _DELTA = (KINDS.index(kind) + 1 for kind in ("delete", "delta"))


def events_from_turns(turns: DataFrame, first_turn: int = 0) -> DataFrame:
    """Convert each row of ``conv_id``, ``turn``, ``role`` and ``text`` to a ``message`` event.

    Turns are renumbered from 0. Null turns sort last, ties are broken by role and then by the MD5 digest of the
    text, and duplicate rows are kept as separate turns. Null roles and texts become empty strings.

    ``first_turn`` is only an optimization hint: conversations numbered consecutively from it need no sorting, so
    their texts are not shuffled.
    """
    normalized = turns.selectExpr(
        "conv_id",
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "nvl(string(role), '') AS role",
        "nvl(string(text), '') AS text",
    )
    is_consecutive = f"count(DISTINCT turn) = count(*) AND min(turn) = {first_turn} AND max(turn) < {first_turn} + count(*)"
    to_renumber = (
        normalized.groupBy("conversation")
        .agg(F.expr(is_consecutive).alias("counts_up"))
        .filter("NOT counts_up")
    )
    to_renumber = Workspace(turns.sparkSession).store(
        "uneven", to_renumber.select("conversation")
    )

    consecutive = lookup_join(
        normalized, to_renumber, ["conversation"], "left_anti"
    ).withColumn("turn", F.col("turn") - first_turn)
    numbered = consecutive.unionByName(
        _renumber_turns(
            lookup_join(normalized, to_renumber, ["conversation"], "left_semi")
        )
    )
    return numbered.selectExpr(
        "conv_id", "turn", "turn + 1 AS seq", "'message' AS kind", "role", "text"
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``turn``, the last non-null ``role`` (or empty) and ``text``.

    Redelivered events are deduplicated. Events with the same ``seq`` are applied in ``KINDS`` order and then by text,
    and a null ``seq`` sorts first. Null text is treated as empty, and events of a null or unknown kind are skipped.
    A null ``conv_id`` or ``turn`` is a valid grouping key. Other columns are ignored.
    """
    return _fold_pages(events, PAGE_TURNS).select("conv_id", F.inline("messages"))


def format_chats(
    events: DataFrame, trained_role: str = "assistant", page_turns: int = PAGE_TURNS
) -> DataFrame:
    """Render the messages from ``fold_events`` in pages of ``page_turns`` turns that concatenate to a full transcript.

    Returns ``conv_id``, the sort key ``page``, the ``formatted`` text, its ``loss_spans`` (the zero-based ``start`` and
    ``length``, in code points, of each ``trained_role`` text), and ``is_whole``, which is true if all of the
    conversation's events are on page 0. A message with a null turn comes last. Pages whose messages were all deleted
    are omitted, and an empty log returns an empty result.
    """

    def render_message(message: Column) -> Column:
        role = F.replace(
            F.replace(message["role"], F.lit("%"), F.lit("%25")),
            F.lit("\n"),
            F.lit("%0A"),
        )
        header = F.concat(F.lit(START), _escape(role), F.lit("\n"))
        body = _escape(message["text"])
        return F.struct(
            header.alias("head"),
            body.alias("body"),
            (message["role"] == trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((start + length + len(END)).alias("end"), spans.alias("spans"))

    pages = _fold_pages(events, page_turns).withColumn(
        "turns", F.transform("messages", render_message)
    )
    initial_state = F.expr(
        "CAST(struct(0, array()) AS struct<end int, spans array<struct<start int, length int>>>)"
    )
    formatted = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(END))
        ),
        "",
    )
    spans = F.aggregate("turns", initial_state, accumulate_spans)["spans"]
    return pages.select(
        "conv_id",
        "page",
        formatted.alias("formatted"),
        spans.alias("loss_spans"),
        "is_whole",
    )


def parse_rendered_pages(pages: DataFrame) -> DataFrame:
    """Parse rendered pages, adding their ``turns`` (role and text) and the ``loss_texts`` selected by the loss mask."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = _unescape(F.substr(header, F.lit(len(START) + 1)))
        role = F.replace(
            F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
        )
        return F.struct(
            role.alias("role"),
            _unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    turns = F.transform(
        F.array_remove(F.split("formatted", rf"\Q{END}\E"), ""), parse_turn
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: _unescape(
            F.substr("formatted", span["start"] + 1, span["length"])
        ),
    )
    return pages.withColumns({"turns": turns, "loss_texts": loss_texts})


def transcript_digests(pages: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of each conversation's turns and loss text, parsed from the rendered pages.

    Pages marked ``is_whole`` are hashed before the shuffle. Partial digests cannot be combined, so this audit,
    unlike formatting, collects all pages of a longer conversation into one row.
    """

    def aggregate_digest(col_name: str) -> Column:
        chunk = F.struct(
            "page",
            F.when(F.col("is_whole"), F.sha2(col_name, 256))
            .otherwise(F.col(col_name))
            .alias("text"),
        )
        concatenated = F.array_join(F.sort_array(F.collect_list(chunk))["text"], "")
        return F.when(F.bool_and("is_whole"), concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    lines = F.expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    parsed = parse_rendered_pages(pages).withColumns(
        {"lines": lines, "loss": F.array_join("loss_texts", "")}
    )
    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_digest("lines").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        aggregate_digest("loss").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )


def _renumber_turns(turns: DataFrame) -> DataFrame:
    """Renumber each conversation's turns from 0. Scales to conversations of any length."""
    keyed = turns.withColumns(
        {"is_unplaced": F.isnull("turn"), "digest": F.md5("text"), "rows": F.lit(1)}
    )
    groups = OrderedGroups.of(
        keyed, ["conv_id"], ["is_unplaced", "turn", "role", "digest"]
    )
    return (
        groups.running_totals(keyed, ["rows"])
        .withColumn("turn", F.col("rows_running") - 1)
        .select(*turns.columns)
    )


def _group_events_by_page(events: DataFrame, page_turns: int) -> DataFrame:
    """Group by ``conv_id`` and ``page``, returning a deduplicated ``log`` sorted by turn and seq, and ``is_whole``."""
    if page_turns < 1:
        raise ValueError("a page needs at least one turn")
    kind_index = F.array_position(F.lit(list(KINDS)), F.col("kind").cast("string"))
    text = F.expr("nvl(string(text), '') AS text")
    role = F.expr("string(role) AS role")
    event = F.struct("turn", "seq", kind_index.alias("kind_no"), text, role).alias(
        "event"
    )
    event_page = F.expr(
        f"nvl((turn - pmod(turn, {page_turns})) DIV {page_turns}, {2**63 - 1}L) AS home"
    )

    # Events on other pages also send a text-free marker to page 0. Markers are combined map-side, before the shuffle.
    target_page = F.expr("explode(IF(home = 0, array(home), array(home, 0L))) AS page")
    exploded = (
        events.filter(kind_index > 0)
        .select("conv_id", event_page, event)
        .select("*", target_page)
    )
    return exploded.groupBy("conv_id", "page").agg(
        F.expr("sort_array(collect_set(IF(page = home, event, NULL))) AS log"),
        F.expr("bool_and(home = 0) AS is_whole"),
    )


def _fold_pages(events: DataFrame, page_turns: int) -> DataFrame:
    """Fold each page's events into an ordered array of final ``messages``, dropping pages that have none."""
    is_boundary = (
        "at IN (0, size(log)) OR NOT get(log, at).turn <=> get(log, at - 1).turn"
    )
    bounds = F.expr(f"filter(sequence(0, size(log)), at -> {is_boundary})")
    # Index into the log instead of using slice, which would copy the whole log on every call.
    history_sql = "transform(sequence(bounds[no], end - 1), at -> log[at])"
    histories = F.expr(
        f"transform(slice(bounds, 2, size(bounds)), (end, no) -> {history_sql})"
    )
    messages = F.array_compact(F.transform(histories, _fold_message_events))
    # Drop empty pages with a generator: unlike a row filter on size, it evaluates the fold only once per page.
    non_empty_messages = F.explode(
        F.filter(F.array(messages), lambda page_messages: F.size(page_messages) > 0)
    )
    logs = _group_events_by_page(events, page_turns).withColumn("bounds", bounds)
    return logs.select(
        "conv_id", "page", "is_whole", non_empty_messages.alias("messages")
    )


def _fold_message_events(history: Column) -> Column:
    """Return a message's final state, or null if it was deleted. The fold starts at the last non-delta event."""
    starts = F.transform(
        history,
        lambda event, index: F.when(event["kind_no"] == _DELTA, 1).otherwise(index + 1),
    )
    start = F.array_max(starts)
    role = F.nvl(
        F.try_element_at(F.array_compact(history["role"]), F.lit(-1)), F.lit("")
    )
    text = F.array_join(F.slice(history["text"], start, F.size(history)), "")
    message = F.struct(
        history[0]["turn"].alias("turn"), role.alias("role"), text.alias("text")
    )
    return F.when(F.element_at(history, start)["kind_no"] != _DELETE, message)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")
