"""Turning chat logs into training text, with built-in expressions alone.

Services log a conversation anew with every request, so one exchange leaves many snapshots, each a
prefix of the next. Training on all of them would repeat its opening many times over.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    lead,
    length,
    lit,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from beaconlake.functions.expressions import with_column_no_pushdown
from beaconlake.llm.frames import (
    with_lookup_column,
    partition_by_range,
    fingerprint,
    materialize_with_cleanup,
    text_or_empty,
)
from beaconlake.llm.spans import prefix_scan
from beaconlake.operators.skew import HotKeys

_TURN_ORDER = ("turn", "role", "digest")
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role, a line break, its text, ``closing`` and a line break.

    The defaults are ChatML. The model is trained on the turns of ``trained_role``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_copies)`` of the conversations that no longer one begins with.

    ``turns`` are ``(conv_id, turn, role, text)``; other columns are not read. Conversations are
    compared by their roles and texts in order, whatever the turns' numbers. Of equal ones, the
    smallest id stands for all ``n_copies``. A turn without an id belongs to no conversation, and
    one without a number comes first. A null role is ``unknown`` and a null text is empty. Repeated
    rows count once, and different turns with one number are ordered by role and the text's MD5.
    """
    return _find_maximal_prefixes(
        materialize_with_cleanup(_hash_prefixes(turns).drop(*_TURN_ORDER))
    ).drop("place")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 10_000,
) -> DataFrame:
    """Render the ``maximal_conversations`` as ``(conv_id, n_copies, n_turns, text, loss_spans)``.

    A last column, ``part``, is 0 unless a conversation has more than ``turns_per_part`` turns. It
    then goes on in further rows, whose texts laid end to end are the whole transcript.

    ``loss_spans`` are the code points, from ``start`` up to ``end``, of each text of the trained
    role with its closing marker. A marker inside a role or text gets a space after its first
    character, so that no one can forge a turn.
    """
    part = floor((col("place") - 1) / turns_per_part)
    identity = struct("conv_id", *_TURN_ORDER)
    # Only the turns beyond a first part are listed, so the texts can mostly stay where they are.
    listed = _hash_prefixes(turns).withColumn("key", when(part > 0, identity))
    prefixes = materialize_with_cleanup(listed.drop(*_TURN_ORDER))
    beyond = materialize_with_cleanup(
        prefixes.filter(col("key").isNotNull()).select("key", part.alias("fact"))
    )
    gathered = (
        with_lookup_column(_normalize_turns(turns), identity, beyond, "part")
        .groupBy("conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(collect_set(struct("turn", "role", "text")).alias("turns"))
    )
    kept = _find_maximal_prefixes(prefixes).withColumn(
        "part", explode(sequence(lit(0), part))
    )
    return _render(gathered.join(kept, ["conv_id", "part"]), template)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        fingerprint(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Each distinct turn with its ``place``, whether it is the ``last``, and its prefix's hash."""
    said = _normalize_turns(turns).drop("text")
    hot = HotKeys.find(said, ["conv_id"])
    ordinary, crowded = hot.split(said)
    prefixes = _with_prefix_hashes(
        _with_turn_positions(ordinary.distinct(), ["conv_id"]), ["conv_id"]
    )
    return (
        prefixes.unionByName(_hash_prefixes_chunked(crowded.distinct()))
        if hot
        else prefixes
    )


def _hash_prefixes_chunked(said: DataFrame) -> DataFrame:
    """Cut conversations that are too long for a task, and carry places and hashes over the cuts."""
    keys = ["conv_id", "stretch"]
    along = Window.partitionBy("conv_id").orderBy("stretch")
    cut = partition_by_range(said, ["conv_id", *_TURN_ORDER], "stretch")
    before = (F.sum("count").over(along) - col("count")).alias("before")
    final = lead("count").over(along).isNull().alias("final")
    stretches = cut.groupBy(*keys).count().select(*keys, before, final)
    overall = {
        "place": col("before") + col("place"),
        "last": col("final") & col("last"),
    }
    numbered = materialize_with_cleanup(
        _with_turn_positions(cut, keys).join(stretches, keys).withColumns(overall)
    )

    totals = numbered.groupBy(*keys).agg(
        *(_prefix_hash(half).alias(half) for half in _HASH_HALVES)
    )
    earlier = (
        bit_xor(half).over(along).bitwiseXOR(col(half)).alias(half)
        for half in _HASH_HALVES
    )
    carried = totals.select(*keys, struct(*earlier).alias("carried"))
    whole = {half: col(half).bitwiseXOR(col("carried")[half]) for half in _HASH_HALVES}
    hashed = _with_prefix_hashes(numbered, keys).join(carried, keys).withColumns(whole)
    return hashed.drop("stretch", "before", "final", "carried")


def _with_turn_positions(said: DataFrame, keys: Sequence[str]) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy(*_TURN_ORDER)
    return said.withColumns(
        {
            "place": row_number().over(in_order),
            "last": lead("role").over(in_order).isNull(),
        }
    )


def _with_prefix_hashes(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy(*_TURN_ORDER)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return numbered.withColumns(
        {half: _prefix_hash(half).over(so_far) for half in _HASH_HALVES}
    )


def _prefix_hash(half: str) -> Column:
    """Each turn's hash depends on its place, so their running XOR is a hash of the prefix."""
    return bit_xor(xxhash64(lit(half), col("place").cast("bigint"), "role", "digest"))


def _find_maximal_prefixes(prefixes: DataFrame) -> DataFrame:
    """``(conv_id, n_copies, place)`` of the last turns whose prefix no conversation continues."""
    # Both sides are reduced to a row per hash first, so a common opening makes no task large.
    continued = prefixes.filter(~col("last")).select(*_HASH_HALVES).distinct()
    whole = prefixes.filter("last").groupBy(*_HASH_HALVES)
    distinct = whole.agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_copies"),
        F.max("place").alias("place"),
    )
    return distinct.join(continued, list(_HASH_HALVES), "left_anti").drop(*_HASH_HALVES)


def _render(chats: DataFrame, template: ChatTemplate) -> DataFrame:
    def defused(value: Column) -> Column:
        for marker in (template.opening, template.closing):
            value = replace(value, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return value

    def spelled(said: Column) -> Column:
        return struct(
            said.turn.alias("turn"),
            said.role.alias("role"),
            fingerprint(said.text).alias("digest"),
            concat(lit(template.opening), defused(said.role), lit("\n")).alias("head"),
            concat(defused(said.text), lit(template.closing)).alias("body"),
        )

    chats = with_column_no_pushdown(
        chats, "turns", sort_array(transform("turns", spelled))
    )
    lines = transform("turns", lambda turn: concat(turn.head, turn.body, lit("\n")))
    ends = prefix_scan(
        transform("turns", lambda turn: length(turn.head) + length(turn.body) + 1)
    )
    spans = zip_with(
        "turns",
        ends,
        lambda turn, end: when(
            turn.role == template.trained_role,
            struct(
                (end - 1 - length(turn.body)).alias("start"), (end - 1).alias("end")
            ),
        ),
    )
    return chats.select(
        "conv_id",
        "n_copies",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(lines, "").alias("text"),
        array_compact(spans).alias("loss_spans"),
        "part",
    )
