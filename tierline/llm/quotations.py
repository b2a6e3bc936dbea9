"""Thread email and forum messages into chat conversations by quoted text, using only DataFrame functions.

Messages have a `message_id` (long), a `channel` that scopes quote matching (such as a mailing list or
subject), a `sent` timestamp or sequence number, a `role` and a `text`. Other columns are ignored.

Passages are matched sentence by sentence on hashes of their alphanumeric characters, so quotes may be
partial, rewrapped or interleaved with replies. Each hash maps to one original, the first message that
wrote it, which avoids a many-to-many join on passages that thousands of messages write or quote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import optimizer_barrier, named_struct
from tierline.operators.graph import find_roots
from tierline.operators.joins import skew_join
from tierline.operators.ordered import top_n_per_group
from tierline.sources.scratch import materialize

# A line such as "On Monday, Sam wrote:" that introduces a quote.
_ATTRIBUTION_PATTERN = (
    r"(?md)^.*+(?<=wrote:|writes:|schrieb:|écrit :|escribió:)\n(?=\s*+>)"
)
# Consecutive non-blank lines with the same quote prefix, or else a single line.
_PARAGRAPH_PATTERN = r"(?md)^([ \t>]*+)(?:.++(?:\n\1[^ \t>\n].*+)*+)?"
_SHALLOW_QUOTE_PATTERN = r"(?md)^(?:[ \t]*+>){1,2}+(?![ \t]*+>)"
_SENTENCE_END_PATTERN = r"[.!?。] "
_SEND_ORDER = ("sent", "digest")


def link_quotations(messages: DataFrame, min_chars: int = 12) -> DataFrame:
    """Return one row per message with quotes stripped from `text`, plus its `parent_id` and `quote_level`.

    The parent is an earlier message in the same channel, chosen by shallowest quote level, then most
    quoted characters, then latest sent. If the direct parent is missing, a nested quote therefore links
    to the previous ancestor. A sentence with fewer than `min_chars` alphanumeric characters, such as a
    greeting, is ignored if several messages wrote it, unless it is both a whole message and a whole quote.

    Null text is treated as empty, null channels form one channel, and a null `sent` sorts first; IDs break
    ties. A null ID is replaced by a hash of the row. Duplicate IDs are resolved by keeping the earliest row.
    Lines starting with ">>> " are treated as code unless the message also has a shallower quote. Cost is
    linear in text length, and empty input returns no rows.

    Links are computed from hashes only. Texts are shuffled once, by ID, and once more in `build_conversations`.
    """
    parsed = materialize(_parse_messages(messages, min_chars))
    retained = skew_join(
        parsed, _find_superseded_messages(parsed), ["message_id", "digest"], "left_anti"
    )
    passages = retained.select(
        F.struct("sent", "message_id").alias("message"), F.inline("passages")
    )
    matches = skew_join(
        passages.filter("level > 0"), _find_passage_origins(passages), "passage"
    )
    quotes = matches.filter("(is_telling OR is_unique) AND original < message")
    candidates = quotes.groupBy("message.message_id", "level", "original").agg(
        F.sum("chars").alias("chars")
    )
    parents = top_n_per_group(
        candidates, ["message_id"], ["level", F.desc("chars"), F.desc("original")], 1
    ).select(
        "message_id",
        F.col("original.message_id").alias("parent_id"),
        F.col("level").alias("quote_level"),
    )
    texts = top_n_per_group(
        parsed.drop("passages"), ["message_id"], _SEND_ORDER, 1
    ).drop("digest")
    return texts.join(materialize(parents), "message_id", "left")


def build_conversations(linked: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Chain the output of `link_quotations` into conversations in which each turn replies to the previous one.

    The first reply to a message continues its conversation. Later replies and messages without a parent
    start new ones, so every message belongs to exactly one. A conversation takes the ID of its first
    message and is split into rows of at most `turns_per_part` turns to bound row and group sizes.
    Output columns: `conversation_id`, `part`, `channel`, `replies_to` (the parent of the part's first
    turn), `n_turns`, `messages`, and `text` (the turns in chat markup, with null roles as `unknown`).
    Markup inside a role or message is escaped in `text` to prevent turn injection, but preserved in `messages`.
    """
    replies = linked.filter(F.isnotnull("parent_id")).groupBy("parent_id")
    first_replies = replies.agg(
        F.min(F.struct("sent", "message_id"))["message_id"].alias("message_id")
    )
    edges = (
        linked.select("message_id")
        .join(first_replies, "message_id", "left")
        .toDF("node", "parent")
    )
    turns = find_roots(edges).selectExpr(
        "node AS message_id", "target AS conversation_id", "steps AS turn"
    )

    message = named_struct(message_id="message_id", role="role", content="text").alias(
        "message"
    )
    part = F.floor(F.col("turn") / turns_per_part).cast("int").alias("part")
    parts = linked.join(turns, "message_id").groupBy("conversation_id", part, "channel")
    ordered = parts.agg(
        F.sort_array(F.collect_list(F.struct("turn", "parent_id", message))).alias(
            "turns"
        )
    )
    return ordered.select(
        "conversation_id",
        "part",
        "channel",
        F.col("turns")[0]["parent_id"].alias("replies_to"),
        F.size("turns").alias("n_turns"),
        F.col("turns.message").alias("messages"),
        F.array_join(F.transform("turns.message", _format_chat_turn), "\n").alias(
            "text"
        ),
    )


def _find_superseded_messages(parsed: DataFrame) -> DataFrame:
    """Return the `message_id` and `digest` of rows that share an ID with a different row sent earlier."""
    versions = parsed.select("message_id", F.struct(*_SEND_ORDER).alias("version"))
    bounds = versions.groupBy("message_id").agg(
        F.min("version").alias("first"), F.max("version").alias("last")
    )
    superseded = skew_join(
        versions, materialize(bounds.filter("first != last")), "message_id"
    ).filter("version != first")
    return materialize(superseded.select("message_id", "version.digest").distinct())


def _find_passage_origins(passages: DataFrame) -> DataFrame:
    """Find each passage's `original`: its only source message if `is_unique`, else the earliest with `is_telling`."""
    is_unique = F.min("message") == F.max("message")
    original = F.when(is_unique, F.min("message")).otherwise(
        F.min(F.when(F.col("is_telling"), F.col("message")))
    )
    return (
        passages.filter("level = 0")
        .groupBy("passage")
        .agg(original.alias("original"), is_unique.alias("is_unique"))
    )


def _format_chat_turn(message: Column) -> Column:
    role = F.regexp_replace(
        F.coalesce(message["role"], F.lit("unknown")), r"[<|>\n]|^(?=end$)", "_"
    )
    content = F.replace(message["content"], F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), content, F.lit("<|end|>"))


def _parse_messages(messages: DataFrame, min_chars: int) -> DataFrame:
    """Extract each message's unquoted `text` and its hashed `passages` at every quote level (0 is unquoted)."""

    def with_quote_level(paragraph: Column) -> Column:
        prefix = F.regexp_extract(paragraph, r"^[ \t>]*", 0)
        return named_struct(
            level=F.length(prefix) - F.length(F.replace(prefix, F.lit(">"))),
            text=paragraph,
        )

    def reset_prompt_level(paragraph: Column) -> Column:
        is_prompt = paragraph["text"].startswith(">>> ") & ~F.col("has_quotes")
        return F.when(is_prompt, paragraph.withField("level", F.lit(0))).otherwise(
            paragraph
        )

    def split_sentences(paragraph: Column) -> Column:
        unwrapped = F.lower(F.replace(paragraph["text"], F.lit("\n"), F.lit(" ")))
        without_spaces = F.replace(
            F.regexp_replace(unwrapped, _SENTENCE_END_PATTERN, "\n"), F.lit(" ")
        )
        return F.split(F.regexp_replace(without_spaces, r"[^\p{L}\p{N}\n]+", ""), "\n")

    def hash_passages(level: Column) -> Column:
        def hash_passage(passage: Column, index: Column) -> Column:
            chars = F.length(passage)
            is_distinctive = (index == 0) | (chars >= min_chars)
            return named_struct(
                level=level,
                passage=F.xxhash64("channel", passage),
                chars=chars,
                is_telling=is_distinctive,
            )

        sentences = F.flatten(
            F.transform(
                F.filter("paragraphs", lambda p: p["level"] == level), split_sentences
            )
        )
        return F.transform(
            F.transform(F.array(sentences), prepend_full_text)[0], hash_passage
        )

    def prepend_full_text(sentences: Column) -> Column:
        return F.array_remove(
            F.array_union(F.array(F.concat_ws("", sentences)), sentences), ""
        )

    digest = F.xxhash64("channel", "sent", "role", "text")
    text = F.regexp_replace(
        F.replace(F.coalesce("text", F.lit("")), F.lit("\r\n"), F.lit("\n")),
        _ATTRIBUTION_PATTERN,
        "",
    )
    paragraphs = F.transform(
        F.regexp_extract_all(text, F.lit(_PARAGRAPH_PATTERN), 0), with_quote_level
    )
    key_cols = [
        F.coalesce("message_id", digest).alias("message_id"),
        digest.alias("digest"),
    ]
    has_quotes = optimizer_barrier(F.col("text").rlike(_SHALLOW_QUOTE_PATTERN))
    with_paragraphs = messages.withColumn("has_quotes", has_quotes).select(
        *key_cols,
        "channel",
        "sent",
        "role",
        F.transform(paragraphs, reset_prompt_level).alias("paragraphs")
    )
    unquoted_text = F.array_join(
        F.filter("paragraphs", lambda p: p["level"] == 0)["text"], "\n"
    )
    return with_paragraphs.withColumns(
        {
            "text": F.btrim(
                F.regexp_replace(unquoted_text, r"\n\n\n+", "\n\n"), F.lit(" \t\n")
            ),
            "passages": F.flatten(
                F.transform(F.array_distinct("paragraphs.level"), hash_passages)
            ),
        }
    ).drop("paragraphs")
