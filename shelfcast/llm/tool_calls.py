"""Convert tool-use conversations to canonical JSON using only built-in Spark functions.

Logs record tool results in arrival order. This module joins each result to its call by id and
sorts all *items* (messages, calls and results) in dependency order. Invalid items are not
dropped; their validation errors are listed in the ``problems`` column.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from shelfcast.llm.execution import materialize
from shelfcast.llm.hot_keys import SALT_COL, HotKeys
from shelfcast.llm.json_schemas import conforms_to_schema
from shelfcast.operators.ordering import running_total

# ``arguments`` is a JSON string, and ``after`` lists the ids of the calls this call depends on.
CALLS_TYPE = (
    "array<struct<id: string, name: string, arguments: string, after: array<string>>>"
)

_MESSAGE, _CALL, _RESULT = range(3)
_MAX_TURN = 2**63 - 1
_UNSCHEDULED_WAVE = 2**31 - 1


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Join tool results to their calls and return one row per message, call or result.

    The output has ``conv_id``, the sort key ``order``, ``type``, ``json`` and ``problems``.
    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text`` and, optionally, ``tool_calls``
    (see ``CALLS_TYPE``) and ``tool_call_id``. Rows with role ``tool`` are results. ``tools`` maps
    each tool name to the JSON Schema of its arguments.

    Each message is followed by its calls in topological *waves*: calls with no dependencies, then
    their results, then the calls those unblock, and so on. The JSON is compact, omits null fields
    and has sorted keys, including within arguments. Possible call problems are ``unknown_tool``,
    ``malformed_arguments``, ``invalid_arguments``, ``repeated_call_id``, ``missing_result``,
    ``cyclic_dependency`` and ``unmet_dependency`` (the dependency does not exist or belongs to a
    later message). Possible result problems are ``orphan_result`` (the result stays at its own
    turn) and ``repeated_result``.

    Null text is treated as empty, null turns sort last, null call ids never match, and rows with
    a null ``conv_id`` form one conversation. Ties on ``turn`` are broken by a content hash, and
    duplicate rows produce duplicate items.
    """
    normalised = _normalise_turns(turns)
    calls = _explode_calls(normalised, _assign_topological_waves(col("tool_calls")))
    results = normalised.filter("role <=> 'tool'").select(
        _call_key("tool_call_id"), "place", "text"
    )
    call_index = _CallIndex(calls, results, _needs(normalised))
    return (
        _build_message_items(normalised)
        .unionByName(_build_call_items(call_index.with_faults(calls), tools))
        .unionByName(_build_result_items(call_index.with_calls(results)))
    )


def build_transcripts(
    items: DataFrame,
    turns_per_part: int = 256,
    max_items: int = 4096,
    items_per_task: int = 100_000,
) -> DataFrame:
    """Aggregate each conversation's items into ordered, deduplicated JSON arrays.

    Long conversations are chunked rather than truncated: a new ``part`` starts every
    ``turns_per_part`` turns, and a new ``piece`` within it every ``max_items`` items. Each row has
    ``n_items``, ``n_calls``, its distinct ``problems``, ``valid`` (no problems) and ``json``.
    Parts larger than ``items_per_task`` items are sorted across multiple tasks, with the same result.
    """
    part = call_function("div", col("order.turn"), lit(turns_per_part))
    items_with_part = items.withColumn("part", part)
    hot_keys = HotKeys(items_with_part, ["conv_id", "part"], limit=items_per_task)
    if hot_keys.is_empty():
        return _aggregate_chunks(_number_items_by_part(items_with_part), max_items)
    regular_items, skewed_items = hot_keys.split(items_with_part)
    return _aggregate_chunks(_number_items_by_part(regular_items), max_items).union(
        _aggregate_chunks(_number_items_by_range(skewed_items), max_items)
    )


class _CallIndex:
    """Lookup table of the first call and first result for each call id.

    Hot keys, including null ids, are salted in every join to avoid skew.
    """

    def __init__(self, calls: DataFrame, results: DataFrame, needs: DataFrame):
        call_refs = calls.select(
            "key", struct("place", "index", "wave", "name").alias("call")
        )
        result_refs = results.select("key", col("place").alias("result"))
        all_refs = call_refs.unionByName(result_refs, True).unionByName(
            needs.select("key"), True
        )
        has_id = col("key.id").isNotNull()
        entries = all_refs.groupBy("key").agg(
            when(has_id, F.min("call")).alias("first_call"),
            when(has_id, F.min("result")).alias("first_result"),
            count("call").alias("calls"),
            count("*").alias("uses"),
        )
        self._needs = needs
        self._entries = materialize(entries)
        self._hot = HotKeys(self._entries, ["key"], weight=col("uses"))

    def with_calls(self, results: DataFrame) -> DataFrame:
        """Add the matching ``first_call`` and a ``repeated`` flag to each result."""
        is_repeated = (col("first_result") != col("place")).alias("repeated")
        return materialize(
            self._looked_up(results).select(*results.columns, "first_call", is_repeated)
        )

    def with_faults(self, calls: DataFrame) -> DataFrame:
        """Add ``repeated``, ``unanswered`` and ``unmet`` flags to each call; null means false.

        Only invalid entries are joined, so calls avoid a shuffle as long as Spark can broadcast them.
        """
        invalid_entries = self._entries.filter(
            "calls > 1 OR calls = 1 AND first_result IS NULL"
        ).select(
            "key",
            struct("first_call.place", "first_call.index").alias("first"),
            col("first_result").isNull().alias("unanswered"),
        )
        is_unmet = col("first_call").isNull() | (col("first_call.place") > col("place"))
        unmet_dependencies = self._looked_up(self._needs).filter(is_unmet)
        blocked_calls = unmet_dependencies.selectExpr(
            "caller AS key", "place", "index", "true AS unmet"
        ).distinct()
        flagged_calls = (
            self._spread(calls)
            .join(
                materialize(self._hot.copies(invalid_entries)),
                ["key", SALT_COL],
                "left",
            )
            .join(
                materialize(self._hot.copies(blocked_calls)),
                ["key", SALT_COL, "place", "index"],
                "left",
            )
        )
        is_repeated = col("id").isNotNull() & (col("first") != struct("place", "index"))
        return flagged_calls.withColumn("repeated", is_repeated)

    def _looked_up(self, df: DataFrame) -> DataFrame:
        entries = self._hot.copies(self._entries).hint("shuffle_hash")
        return self._spread(df).join(entries, ["key", SALT_COL], "left")

    def _spread(self, df: DataFrame) -> DataFrame:
        """Salt hot keys, including the partition id since nothing else distinguishes duplicate rows."""
        return self._hot.spread(df, struct("place", spark_partition_id())).drop("_hot")


def _number_items_by_part(items: DataFrame) -> DataFrame:
    """Deduplicate items and add a 1-based row ``number`` within each part."""
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "part").orderBy("order")
    )
    return (
        items.repartition("conv_id", "part").distinct().withColumn("number", row_number)
    )


def _number_items_by_range(items: DataFrame) -> DataFrame:
    """Number items in parts too large for one task, dropping duplicates before the first shuffle."""
    deduplicated = items.distinct().withColumns(
        {"group": struct("conv_id", "part"), "one": lit(1)}
    )
    numbered = running_total(deduplicated, "group", "order", "one")
    return numbered.select(*items.columns, col("running_total").alias("number"))


def _aggregate_chunks(items: DataFrame, max_items: int) -> DataFrame:
    chunk_index = call_function("div", col("number") - 1, lit(max_items))
    sorted_json = sort_array(collect_list(struct("order", "json")))["json"]
    problems = sort_array(array_distinct(flatten(collect_list("problems"))))
    return items.groupBy("conv_id", "part", chunk_index.alias("piece")).agg(
        count("*").alias("n_items"),
        count_if(col("type") == "tool_call").alias("n_calls"),
        problems.alias("problems"),
        (size(problems) == 0).alias("valid"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )


def _normalise_turns(turns: DataFrame) -> DataFrame:
    """Select the expected columns and add ``place``, a struct of the turn and a tie-breaking hash."""
    optional_types = {"tool_calls": CALLS_TYPE, "tool_call_id": "string"}
    defaults = {
        name: lit(None).cast(data_type) for name, data_type in optional_types.items()
    }
    normalised = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        "role",
        coalesce("text", lit("")).alias("text"),
        *(
            name if name in turns.columns else defaults[name].alias(name)
            for name in optional_types
        ),
    )
    content_hash = xxhash64("text", to_json(struct("role", *optional_types)))
    return normalised.withColumn("place", struct("turn", content_hash.alias("tie")))


def _call_key(call_id_col: str) -> Column:
    """Build the composite join key, since call ids are unique only within a conversation."""
    return struct("conv_id", col(call_id_col).alias("id")).alias("key")


def _explode_calls(turns: DataFrame, entries: Column) -> DataFrame:
    """Explode ``entries``, an array of structs with ``call`` and ``index``, into one row per call."""
    calls = turns.filter(size("tool_calls") > 0).select(
        "conv_id", "place", inline(entries)
    )
    return calls.select("*", "call.*", _call_key("call.id")).drop("call")


def _needs(turns: DataFrame) -> DataFrame:
    """Return one row per call and dependency. ``caller`` is the dependent call's key."""
    entries = transform(
        "tool_calls", lambda x, i: struct(x.alias("call"), i.alias("index"))
    )
    dependencies = _explode_calls(turns, entries).withColumn("needed", explode("after"))
    return dependencies.select(
        col("key").alias("caller"), "place", "index", _call_key("needed")
    )


def _assign_topological_waves(calls: Column) -> Column:
    """Assign a wave to each of a message's calls using Kahn's topological sort.

    Calls in or downstream of a cycle keep ``_UNSCHEDULED_WAVE``.
    """

    def init_entry(call: Column, index: Column) -> Column:
        declared_ids = array_compact(coalesce(call["after"], array()))
        dependencies = array_intersect(declared_ids, calls["id"])
        initial_wave = lit(_UNSCHEDULED_WAVE).alias("wave")
        return struct(
            call.alias("call"),
            index.alias("index"),
            dependencies.alias("needs"),
            initial_wave,
        )

    def is_ready(entry: Column) -> Column:
        return (entry["wave"] == _UNSCHEDULED_WAVE) & (size(entry["needs"]) == 0)

    def schedule_wave(entries: Column, wave: Column) -> Column:
        def update_entries(ready_ids: Column) -> Column:
            def update_entry(entry: Column) -> Column:
                pending = entry.withField(
                    "needs", array_except(entry["needs"], ready_ids)
                )
                return when(is_ready(entry), entry.withField("wave", wave)).otherwise(
                    pending
                )

            return transform(entries, update_entry)

        return transform(
            array(F.filter(entries, is_ready)["call"]["id"]), update_entries
        )[0]

    return aggregate(
        sequence(lit(0), size(calls) - 1), transform(calls, init_entry), schedule_wave
    )


def _build_message_items(turns: DataFrame) -> DataFrame:
    has_only_calls = (col("text") == "") & (coalesce(size("tool_calls"), lit(0)) > 0)
    order = _sort_key(col("place"), lit(-1), _MESSAGE, lit(0))
    messages = turns.filter(~col("role").eqNullSafe("tool") & ~has_only_calls)
    return _build_items(
        messages, "message", order, {"role": col("role"), "content": col("text")}, {}
    )


def _build_call_items(calls: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    calls = calls.withColumn("parsed", try_parse_json("arguments"))
    parsed = col("parsed")
    schema_checks = (
        when(col("name") == name, conforms_to_schema(parsed, tools[name]))
        for name in tools
    )
    problems = {
        "unknown_tool": col("name").isNull() | ~col("name").isin(*tools),
        "malformed_arguments": parsed.isNull(),
        "invalid_arguments": parsed.isNotNull() & ~coalesce(*schema_checks, lit(True)),
        "repeated_call_id": col("repeated"),
        "missing_result": col("unanswered"),
        "cyclic_dependency": col("wave") == _UNSCHEDULED_WAVE,
        "unmet_dependency": col("unmet"),
    }
    fields = {
        "id": col("id"),
        "name": col("name"),
        "arguments": parsed,
        "raw_arguments": when(parsed.isNull(), col("arguments")),
        "after": when(size("after") > 0, sort_array(array_distinct("after"))),
    }
    order = _sort_key(col("place"), col("wave"), _CALL, col("index"))
    return _build_items(calls, "tool_call", order, fields, problems)


def _build_result_items(results: DataFrame) -> DataFrame:
    order = _sort_key(
        coalesce("first_call.place", "place"),
        coalesce("first_call.wave", lit(-1)),
        _RESULT,
        coalesce("first_call.index", lit(0)),
    )
    fields = {
        "call_id": col("key.id"),
        "name": col("first_call.name"),
        "content": col("text"),
    }
    problems = {
        "orphan_result": col("first_call").isNull(),
        "repeated_result": col("repeated"),
    }
    return _build_items(
        results.select("*", "key.conv_id"), "tool_result", order, fields, problems
    )


def _sort_key(
    message_position: Column, wave: Column, kind: int, index: Column
) -> Column:
    """Build an item's sort key. The row's own ``place`` breaks ties between results of one call."""
    secondary_keys = {
        "wave": wave,
        "kind": lit(kind),
        "index": index,
        "own": col("place"),
    }
    fields = {
        "turn": message_position["turn"],
        "tie": message_position["tie"],
        **secondary_keys,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_items(
    df: DataFrame,
    item_type: str,
    order: Column,
    fields: Mapping[str, Column],
    problems: Mapping[str, Column],
) -> DataFrame:
    fields = {**fields, "type": lit(item_type)}
    canonical = struct(*(fields[name].alias(name) for name in sorted(fields)))
    problem_names = array(
        *(when(condition, name) for name, condition in problems.items())
    )
    return df.select(
        "conv_id",
        order.alias("order"),
        lit(item_type).alias("type"),
        to_json(canonical, {"ignoreNullFields": "true"}).alias("json"),
        array_compact(problem_names.cast("array<string>")).alias("problems"),
    )
