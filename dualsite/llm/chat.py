"""Chat transcripts with linked tool calls, as canonical JSON, in built-in SQL functions only.

Calls and results are joined by the call's identifier. A call may build on one earlier call, its
parent. Calls are put in topological order: pointer jumping gives every call the number of its
ancestors and the latest turn among them, in as many rounds as the logarithm of the longest chain.
Arguments are checked against the tool's schema. Each message, call and result becomes one line of
canonical JSON: keys in order, no spaces, numbers without trailing zeros.

A conversation is never gathered in one row: its lines come in order of (turn, depth, kind, call_id).

Defined results, as ``problem`` of a call; its line is written all the same:
``no id``, ``repeated id`` (all calls of that id), ``unknown tool``, ``malformed arguments`` (not a JSON
object, or with a repeated key; written as a string), ``missing argument``, ``unknown argument``,
``wrong type``, ``unknown parent``, ``circular`` (its ancestors form a ring; depth null) and
``no result``. Of several results for one id the first in text order counts. A result without a call
is a line with the problem ``no call``. Null texts are JSON nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dualsite.llm.common import stored

#: JSON types of a schema and the value types that they admit.
TYPES = {"integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "string": "STRING",
         "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}


def call_order(calls: DataFrame) -> DataFrame:
    """(id, n_calls, depth, latest, lost): per identifier the number of calls, of ancestors, the
    latest turn up to it, and whether an ancestor is unknown. Depth is null in a ring."""
    ids = stored(calls.where("call_id is not null").groupBy("call_id").agg(
        F.count("*").alias("n_calls"), F.min("parent_id").alias("up"), F.min("turn").alias("latest"))
        .withColumnRenamed("call_id", "id"), "call-ids")
    known = ids.select(F.col("id").alias("known"))
    state = stored(ids.join(known, F.col("up") == F.col("known"), "left").select(
        "id", "n_calls", "latest", F.col("known").alias("up"),
        F.when(F.col("known").isNull(), 0).otherwise(1).alias("depth"),
        (F.col("up").isNotNull() & F.col("known").isNull()).alias("lost")), "call-order")
    for _ in range(ids.count().bit_length() + 1):
        if state.where("up is not null").isEmpty():
            break
        above = state.select(F.col("id").alias("above"), F.col("up").alias("next"),
                             F.col("depth").alias("more"), F.col("latest").alias("before"),
                             F.col("lost").alias("lost_above"))
        state = stored(state.join(above, F.col("up") == F.col("above"), "left").select(
            "id", "n_calls", F.greatest("latest", "before").alias("latest"), F.col("next").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            (F.col("lost") | F.coalesce("lost_above", F.lit(False))).alias("lost")), "call-order")
    return state.select("id", "n_calls", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"),
                        "latest", "lost")


def argument_problem(arguments: Column, parameters: Column) -> Column:
    """What is wrong with variant ``arguments`` for ``parameters``, an array of (parameter, type,
    required); null if nothing is."""
    values = F.transform_values(arguments.try_cast("map<string,variant>"),
                                lambda _, value: F.schema_of_variant(value))
    names = F.map_keys(values)

    def wrong(p: Column) -> Column:
        pattern = F.lit("")
        for name, admitted in TYPES.items():
            pattern = F.when(p["type"] == name, f"^({admitted})$").otherwise(pattern)
        return F.array_contains(names, p["parameter"]) & ~F.regexp_like(
            F.element_at(values, p["parameter"]), pattern)

    return (F.when(parameters.isNull(), "unknown tool")
            .when(values.isNull(), "malformed arguments")
            .when(F.exists(parameters, lambda p: p["required"] & ~F.array_contains(names, p["parameter"])),
                  "missing argument")
            .when(F.exists(names, lambda n: ~F.exists(parameters, lambda p: p["parameter"] == n)),
                  "unknown argument")
            .when(F.exists(parameters, wrong), "wrong type"))


def _line(**fields: Column) -> Column:
    return F.to_json(F.struct(*[value.alias(name) for name, value in sorted(fields.items())]),
                     {"ignoreNullFields": "false"})


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Lines (conv_id, turn, depth, kind, call_id, problem, line) of all conversations.

    ``messages`` has conv_id, turn, role and text; ``calls`` call_id, parent_id, conv_id, turn, name and
    arguments, a JSON text; ``results`` call_id and content; ``schemas`` name, parameter, type and
    required. Other columns are left out.
    """
    tools = schemas.where("parameter is not null").groupBy("name").agg(F.sort_array(F.collect_set(F.struct(
        "parameter", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters"))
    tools = tools.withColumnRenamed("name", "tool")
    answers = results.where("call_id is not null").groupBy("call_id").agg(
        F.min("content").alias("content")).withColumnRenamed("call_id", "answered")
    own = calls.select("call_id", "parent_id", "conv_id", "turn", "name", "arguments")
    linked = (own.join(tools, F.col("name") == F.col("tool"), "left")
              .join(call_order(own), F.col("call_id") == F.col("id"), "left")
              .join(answers, F.col("call_id") == F.col("answered"), "left")
              .withColumn("values", F.try_parse_json("arguments")))
    problem = F.coalesce(
        F.when(F.col("call_id").isNull(), "no id").when(F.col("n_calls") > 1, "repeated id"),
        argument_problem(F.col("values"), F.col("parameters")),
        F.when(F.col("lost"), "unknown parent").when(F.col("depth").isNull(), "circular")
        .when(F.col("answered").isNull(), "no result"))
    arguments = F.coalesce(F.col("values"), F.col("arguments").cast("variant"))
    call_line = _line(arguments=arguments, id=F.col("call_id"), name=F.col("name"), role=F.lit("call"))
    result_line = _line(content=F.col("content"), id=F.col("call_id"), role=F.lit("result"))
    place = [F.col("conv_id"), F.greatest("turn", "latest").alias("turn"), F.col("depth")]
    both = F.array(F.struct(F.lit("call").alias("kind"), call_line.alias("line")),
                   F.struct(F.lit("result").alias("kind"), result_line.alias("line")))
    call_lines = linked.select(*place, "call_id", problem.alias("problem"), F.explode(F.filter(
        both, lambda x: (x["kind"] == "call") | F.col("answered").isNotNull())).alias("x"))
    said = _line(content=F.col("text"), role=F.col("role"))
    none = F.lit(None).cast("string")
    order = ["conv_id", "turn", "depth", "kind", "call_id", "problem", "line"]
    spoken = messages.select("conv_id", "turn", F.lit(-1).alias("depth"), F.lit("message").alias("kind"),
                             none.alias("call_id"), none.alias("problem"), said.alias("line"))
    known = own.select(F.col("call_id").alias("known"))
    orphans = (results.join(known, F.col("call_id") == F.col("known"), "left_anti")
               .select(F.lit(None).cast(messages.schema["conv_id"].dataType).alias("conv_id"),
                       F.lit(None).cast(messages.schema["turn"].dataType).alias("turn"),
                       F.lit(None).cast("int").alias("depth"), F.lit("result").alias("kind"), "call_id",
                       F.lit("no call").alias("problem"), result_line.alias("line")))
    return (spoken.unionByName(call_lines.select("*", "x.kind", "x.line").select(*order))
            .unionByName(orphans.select(*order)))
