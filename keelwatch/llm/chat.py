"""Convert threads with quoted replies into clean conversations in reply order.

Quoted lines, at any `>` nesting depth, are split into passages that are normalised and hashed. Joining them to their
source messages identifies each message's parent. The quotes can then be stripped, because each reply is placed
directly under its parent.

Conversations may be of any length: no step collects a long one into a single task or row. Linking and ordering use
only keys and hashes, and the text is merged back in at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.llm.columns import let
from keelwatch.llm.corpus import text_or_empty
from keelwatch.llm.sieve import apply_bloom_filter
from keelwatch.operators.ordering import OrderedGroups
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.operators.skew import join_summary, join_dimension

# Treat a fenced code block as one line, so that prompts such as `>>>` inside it aren't parsed as quotes.
LINE_PATTERN = r"(?dms)^```.*?^```[^\n]*+|^[^\n]*+"
QUOTE_PREFIX_PATTERN = r"^[ \t]*+(?:>[ \t]*+)++"
ATTRIBUTION_PATTERN = (
    r"(?iu)(?:wrote|writes|said|schrieb[^:]{0,80}|a écrit|escribió) ?:\s*+$"
)
SENTENCE_END_PATTERN = r"[.!?]\s"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
MESSAGE_KEY = ["thread", "number"]
PASSAGE_KEY = ["thread", "passage"]
MESSAGE_FIELDS = ["position", "turn", "role", "reply_to", "is_linked", "content"]


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message (`conv_id`, `turn`, `role`, `text`) to its parent, assign its position and strip its quotes.

    The parent is the earlier message that contributed most of the shallowest traceable quote, with ties going to the
    latest. Without such a quote, it is the previous message. Returns `conv_id`, `position` (1-based, depth-first, with
    siblings in turn order), `turn`, `role`, `reply_to` (the parent's turn), `is_linked` (by a quote) and `content`.

    Identical rows are deduplicated. Null turns sort last, and tied turns are ordered by role and text hash. Null text
    is treated as empty, a null role becomes `unknown`, and messages with a null `conv_id` form one conversation. Other
    columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    return _merge_content_and_positions(
        _union_content_and_positions(_with_message_keys(messages))
    ).select("thread.conv_id", *MESSAGE_FIELDS)


def format_conversations(
    messages: DataFrame, *, part_messages: int = 1_000
) -> DataFrame:
    """Return one row per conversation `part` (0-based), each with at most `part_messages` messages.

    Each row has the ordered `messages` from `link_replies`, `n_messages`, `n_linked`, and `text` in ChatML. The text
    omits messages that are empty after quote removal, and escapes turn markers inside a message.
    """

    def render_chatml(message: Column) -> Column:
        escaped_body = F.regexp_replace(
            F.concat_ws("\n", message["role"], message["content"]), r"<\|(?=im_)", "< |"
        )
        return F.concat(F.lit(TURN_START), escaped_body, F.lit(f"{TURN_END}\n"))

    def group_into_parts(df: DataFrame) -> DataFrame:
        part = F.floor((F.col("position") - 1) / part_messages).alias("part")
        return (
            _merge_content_and_positions(df)
            .groupBy("thread", part)
            .agg(
                F.count("*").alias("n_messages"),
                F.count_if("is_linked").alias("n_linked"),
                F.sort_array(F.collect_list(F.struct(*MESSAGE_FIELDS))).alias(
                    "messages"
                ),
            )
        )

    # Repartition single-part conversations by thread before aggregating, so their text is shuffled only once.
    keyed_messages = _with_message_keys(messages)
    fingerprint = {"fingerprint": F.xxhash64("thread")}
    long_threads = (
        keyed_messages.groupBy("thread")
        .count()
        .filter(F.col("count") > part_messages)
        .withColumns(fingerprint)
    )
    unioned = _union_content_and_positions(keyed_messages).withColumns(fingerprint)
    long_thread_rows, short_thread_rows = (
        apply_bloom_filter(unioned, long_threads, "fingerprint", passing=passing)
        for passing in (True, False)
    )
    parts = group_into_parts(long_thread_rows).union(
        group_into_parts(short_thread_rows.repartition("thread"))
    )
    non_empty_messages = F.filter("messages", lambda message: message["content"] != "")
    text = F.array_join(F.transform(non_empty_messages, render_chatml), "")
    return parts.select("thread.conv_id", *parts.columns[1:], text.alias("text"))


def _with_message_keys(messages: DataFrame) -> DataFrame:
    """Return each message's `thread`, its `text`, and a `key` that orders and identifies it within the thread."""
    return messages.select(
        # Wrap the id in a struct to make joins on it null-safe.
        F.struct("conv_id").alias("thread"),
        F.struct(
            F.isnull("turn").alias("comes_last"),
            "turn",
            F.coalesce("role", F.lit("unknown")).alias("role"),
            F.xxhash64(text_or_empty()).alias("digest"),
        ).alias("key"),
        text_or_empty().alias("text"),
    )


def _union_content_and_positions(messages: DataFrame) -> DataFrame:
    """Union `content` rows with position (`place`) rows. Unlike a join, this lets the caller partition by thread."""
    contents = messages.select(
        "thread", "key", _strip_quotes(F.col("text")).alias("content")
    )
    positions = _compute_thread_positions(messages).select(
        "thread", "key", F.struct("position", "reply_to", "is_linked").alias("place")
    )
    return union_all([contents, positions])


def _merge_content_and_positions(unioned: DataFrame) -> DataFrame:
    agg_exprs = (
        F.any_value(name, ignoreNulls=True).alias(name) for name in ("place", "content")
    )
    return (
        unioned.groupBy("thread", "key")
        .agg(*agg_exprs)
        .select("thread", "key.turn", "key.role", "place.*", "content")
    )


def _compute_thread_positions(messages: DataFrame) -> DataFrame:
    """Compute `position`, `reply_to` and `is_linked` for each distinct message. Threads without quotes are linear."""
    has_quotes = (
        F.bool_or(F.col("text").rlike(r"(?dm)^[ \t]*+>")).cast("int").alias("quotes")
    )
    numbered = checkpoint(
        OrderedGroups.of(messages, ["thread"], ["key"]).scan(
            messages.groupBy("thread", "key").agg(has_quotes),
            running={"number": F.lit(1)},
            overall={"quotes": F.col("quotes")},
            previous={"preceding": F.struct("key.turn")},
        )
    )
    linear_threads = numbered.filter("quotes = 0").select(
        "thread", "key", "number", "preceding.turn", F.lit(False)
    )
    threads_with_quotes = numbered.filter("quotes > 0").select(*MESSAGE_KEY, "key")

    parent = F.coalesce("quoted", F.col("number") - 1)
    links = threads_with_quotes.join(
        _resolve_quoted_messages(messages, threads_with_quotes), MESSAGE_KEY, "left"
    )
    tree = checkpoint(
        links.select(
            *MESSAGE_KEY,
            "key",
            parent.alias("parent"),
            F.isnotnull("quoted").alias("is_linked"),
        )
    )
    parents = tree.select(
        "thread", F.col("number").alias("parent"), F.col("key.turn").alias("reply_to")
    )
    positioned = tree.join(parents, ["thread", "parent"], "left").join(
        _compute_depth_first_positions(tree), MESSAGE_KEY, "left"
    )
    position = F.coalesce("position", "number").alias("position")
    return positioned.select("thread", "key", position, "reply_to", "is_linked").union(
        linear_threads
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote `depth` and unprefixed `text`, dropping attribution lines that precede a quote."""

    def parse_line(line: Column) -> Column:
        depth = F.regexp_count(
            F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            depth.alias("depth"),
            F.regexp_replace(line, QUOTE_PREFIX_PATTERN, "").alias("text"),
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            line_after_blank = F.when(
                next_line["text"].rlike(r"^\s*+$"), F.get(lines, index + 2)
            )
            next_depth = F.greatest(next_line["depth"], line_after_blank["depth"])
            return ~(
                (F.zeroifnull(next_depth) > line["depth"])
                & line["text"].rlike(ATTRIBUTION_PATTERN)
            )

        return F.filter(lines, should_keep)

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(LINE_PATTERN), 0), parse_line),
        drop_attributions,
    )


def _strip_quotes(text: Column) -> Column:
    unquoted = F.array_join(
        F.filter(_parse_lines(text), lambda line: line["depth"] == 0)["text"], "\n"
    )
    return F.btrim(F.when(text.contains(">"), unquoted).otherwise(text), F.lit("\r\n"))


def _extract_passages(lines: Column) -> Column:
    """Hash the distinct lines and sentences at each quote depth. Sentences still match if a quote is re-wrapped."""

    def normalise(passage: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]++", " "))

    def extract_at_depth(depth: Column) -> Column:
        def to_passage_struct(passage: Column) -> Column:
            return F.struct(
                depth.alias("depth"),
                F.xxhash64(passage).alias("passage"),
                F.length(passage).alias("size"),
            )

        line_texts = F.filter(lines, lambda line: line["depth"] == depth)["text"]
        passages = F.transform(
            F.concat(
                line_texts, F.split(F.array_join(line_texts, " "), SENTENCE_END_PATTERN)
            ),
            normalise,
        )
        return F.transform(
            F.array_remove(F.array_distinct(passages), ""), to_passage_struct
        )

    return F.flatten(F.transform(F.array_distinct(lines["depth"]), extract_at_depth))


def _resolve_quoted_messages(messages: DataFrame, numbered: DataFrame) -> DataFrame:
    """Resolve each message's quote to the number of its source message, returned as `quoted`.

    A passage counts towards every earlier message that contains it unquoted. Its latest source is scored first, and
    the others are looked up only if one could still win, so a footer on every message doesn't cause a quadratic join.
    """
    thread_messages = join_summary(
        messages, numbered.select("thread").distinct(), ["thread"], "left_semi"
    )
    candidates = thread_messages.dropDuplicates(["thread", "key"]).join(
        numbered, ["thread", "key"]
    )
    passages = checkpoint(
        candidates.select(
            *MESSAGE_KEY, F.inline(let(_parse_lines(F.col("text")), _extract_passages))
        )
    )
    is_shared = F.col("writers") > 1
    quotes, metrics = checkpoint_with_metrics(
        _trace_quotes(passages), shared=F.count_if(is_shared)
    )

    # Passages with a single earlier source can be scored without a join.
    scores = _score_matches(
        quotes.withColumn("size", F.when(is_shared, 0).otherwise(F.col("size"))),
        "writer",
    )
    if metrics.get("shared"):
        shared_quotes = quotes.filter(is_shared)
        sources = passages.filter("depth = 0").select(
            *PASSAGE_KEY, F.col("number").alias("writer")
        )
        sources = checkpoint(
            join_summary(
                sources,
                shared_quotes.select(*PASSAGE_KEY).distinct(),
                PASSAGE_KEY,
                "left_semi",
            )
        )
        best_sources = checkpoint(
            _select_best_source(
                _score_matches(
                    scores.unionByName(
                        _match_passages(scores, shared_quotes, sources, "writer")
                    ),
                    "writer",
                )
            )
        )
        scores = best_sources.unionByName(
            _score_competing_sources(best_sources, shared_quotes, sources)
        )
    return _select_best_source(scores).select(
        *MESSAGE_KEY, F.col("writer").alias("quoted")
    )


def _trace_quotes(passages: DataFrame) -> DataFrame:
    """Return the passages of each message's shallowest traceable quote.

    `writers` is the count of a passage's earlier source messages, and `writer` is the latest of them.
    """
    is_unquoted = F.col("depth") == 0
    traced = OrderedGroups.of(passages, PASSAGE_KEY, ["number", F.desc("depth")]).scan(
        passages,
        running={"writers": is_unquoted.cast("int")},
        previous={"writer": F.when(is_unquoted, F.col("number"))},
    )
    return (
        traced.filter("depth > 0 and writer is not null")
        .withColumn("shallowest", F.min("depth").over(Window.partitionBy(*MESSAGE_KEY)))
        .filter("depth = shallowest")
        .select(*MESSAGE_KEY, "passage", "size", "writers", "writer")
    )


def _score_competing_sources(
    best_sources: DataFrame, shared_quotes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Score the sources that could outrank `best_sources` using only the passages in `shared_quotes`.

    A source's score is bounded by the size of the rarest quoted passage it contains plus the sizes of all more common
    ones, and it is no later than that passage's latest source. Passages whose upper bound can't beat the current best
    are pruned before the lookup.
    """
    frequency_window = Window.partitionBy(*MESSAGE_KEY).orderBy(
        F.desc("writers"), "passage"
    )
    best_scores = best_sources.select(
        *MESSAGE_KEY, F.struct("size", "writer").alias("leader")
    )
    upper_bounds = shared_quotes.withColumn(
        "size", F.sum("size").over(frequency_window)
    ).join(best_scores, MESSAGE_KEY)
    rarest_passages = checkpoint(
        upper_bounds.filter(F.struct("size", "writer") > F.col("leader")).select(
            *MESSAGE_KEY, "passage"
        )
    )
    if rarest_passages.isEmpty():
        return best_sources.limit(0)

    # Sources with the same shared passages form a group (`kind`). Score each group once and assign the score to its
    # latest member that precedes the quoting message.
    passage_sets = sources.groupBy("thread", "writer").agg(
        F.sort_array(F.collect_list("passage")).alias("passages")
    )
    members = checkpoint(passage_sets.withColumn("kind", F.xxhash64("passages")))
    groups = members.groupBy("thread", "kind", "passages").agg(
        F.min("writer").alias("earliest")
    )
    groups = checkpoint(
        groups.select(
            "thread", "kind", "earliest", F.explode("passages").alias("passage")
        )
    )
    candidates = (
        join_dimension(rarest_passages, groups, PASSAGE_KEY, "inner")
        .filter("earliest < number")
        .select(*MESSAGE_KEY, "kind")
        .distinct()
    )
    scores = _score_matches(
        _match_passages(candidates, shared_quotes, groups, "kind"), "kind"
    )
    events = checkpoint(
        union_all(
            [scores, members.drop("passages").withColumn("number", F.col("writer"))]
        )
    )
    ordered_groups = OrderedGroups.of(
        events, ["thread", "kind"], ["number", F.asc_nulls_first("writer")]
    )
    return (
        ordered_groups.scan(events, previous={"writer": F.col("writer")})
        .filter("size is not null")
        .drop("kind")
    )


def _match_passages(
    candidates: DataFrame, quotes: DataFrame, sources: DataFrame, source_col: str
) -> DataFrame:
    """Return the `size` of each quoted passage found in a message's candidate sources, identified by `source_col`."""
    candidate_passages = candidates.select(*MESSAGE_KEY, source_col).join(
        quotes.select(*MESSAGE_KEY, "passage", "size"), MESSAGE_KEY
    )
    return join_dimension(
        candidate_passages, sources, [*PASSAGE_KEY, source_col], "left_semi"
    ).select(*MESSAGE_KEY, source_col, "size")


def _score_matches(matches: DataFrame, source_col: str) -> DataFrame:
    return matches.groupBy(*MESSAGE_KEY, source_col).agg(F.sum("size").alias("size"))


def _select_best_source(scores: DataFrame) -> DataFrame:
    """Select the source (`writer`) with the highest score (`size`) for each message. Ties go to the latest."""
    return (
        scores.groupBy(*MESSAGE_KEY)
        .agg(F.max(F.struct("size", "writer")).alias("best"))
        .select(*MESSAGE_KEY, "best.*")
    )


def _compute_depth_first_positions(tree: DataFrame) -> DataFrame:
    """Compute each message's depth-first `position` in branching threads. In other threads it equals `number`.

    An Euler tour of the tree has an entry (`number`) and an exit (`-number`) for each message. Each step points to its
    predecessor (`behind`), and pointer jumping computes the running count of entries in O(log n) iterations.
    """
    branching_threads = tree.filter("parent != number - 1").select("thread").distinct()
    tree = join_dimension(tree, branching_threads, "thread", "left_semi")
    siblings = OrderedGroups.of(tree, ["thread", "parent"], ["number"]).scan(
        tree, previous={"elder": F.col("number")}
    )
    last_children = (
        tree.groupBy("thread", "parent")
        .agg(F.max("number"))
        .toDF(*MESSAGE_KEY, "youngest")
    )
    entries = siblings.select(
        *MESSAGE_KEY, F.coalesce(-F.col("elder"), "parent"), F.lit(1).cast("long")
    )
    exits = tree.join(last_children, MESSAGE_KEY, "left").select(
        "thread", -F.col("number"), F.coalesce(-F.col("youngest"), "number"), F.lit(0)
    )
    tour = entries.union(exits).toDF(*MESSAGE_KEY, "behind", "position")
    while True:
        tour, metrics = checkpoint_with_metrics(
            tour, unfinished=F.count_if(F.col("behind") != 0)
        )
        if not metrics.get("unfinished"):
            return tour.filter("number > 0").drop("behind")
        predecessors = tour.toDF("thread", "behind", "further", "passed")
        jumped = tour.filter("behind != 0").join(predecessors, ["thread", "behind"])
        tour = tour.filter("behind = 0").union(
            jumped.select(*MESSAGE_KEY, "further", F.col("position") + F.col("passed"))
        )
