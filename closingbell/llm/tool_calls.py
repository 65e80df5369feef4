"""Links tool calls of chats with their results and writes them as training records.

Calls and results are joined by conversation and call identifier. Arguments
may use the result of another call, written ``{"$result": "<call id>"}``;
calls are ordered so that each comes after those it uses. Arguments are
checked against the tool's JSON schema, and every record is serialised as
canonical JSON: sorted keys, no spaces, Unicode as is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.shared import stored
from closingbell.llm.text_arrays import slices_by_bytes

KEY = ["conv_id", "call_id"]
ARGUMENTS = 4             # the column of the arguments in what is read and written
TEXT_BYTES = 4 << 20      # arguments held as Python objects at a time
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list,
          "object": dict, "null": type(None)}


def canonical(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)


def used_results(value: object) -> set[str]:
    """Identifiers of the calls whose results stand in the arguments."""
    if isinstance(value, dict):
        if set(value) == {"$result"} and isinstance(value["$result"], str):
            return {value["$result"]}
        value = list(value.values())
    return set().union(*map(used_results, value)) if isinstance(value, list) else set()


def _is_a(value: object, kind: str) -> bool:
    return isinstance(value, _TYPES.get(kind, ())) and not (isinstance(value, bool) and kind in ("integer", "number"))


def schema_errors(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """What breaks the schema.

    Checked are type (one or a list), enum, anyOf, minimum, maximum, minLength,
    maxLength, required, properties, additionalProperties and items.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []  # known only once the other call has run
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_a(value, kind) for kind in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = [f"{at}: not one of the allowed values"] if value not in schema.get("enum", [value]) else []
    if "anyOf" in schema and all(schema_errors(value, choice, at) for choice in schema["anyOf"]):
        errors.append(f"{at}: fits none of the choices")
    if _is_a(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        errors.append(f"{at}: out of range")
    if isinstance(value, str) and not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
        errors.append(f"{at}: of a wrong length")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        for number, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{at}[{number}]")
    return errors


def _levels(calls: DataFrame) -> DataFrame:
    """``level`` of every call that can run.

    Sorting by turn suffices for calls that use earlier turns only; they have
    level 0. The others, and all that use them, come one level after what they use.
    """
    turns = calls.select("conv_id", F.col("call_id").alias("used"), F.col("turn").alias("used_turn"))
    uses = stored(calls.select(*KEY, "turn", F.explode("uses").alias("used"))
                  .join(turns, ["conv_id", "used"], "left"), "call-uses")
    new = stored(uses.where("used_turn is null or used_turn >= turn").select(*KEY).distinct(), "late-calls")
    waiting = new
    while not new.isEmpty():
        behind = uses.join(new.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_semi")
        new = stored(behind.select(*KEY).distinct().join(waiting, KEY, "left_anti"), "late-calls")
        waiting = stored(waiting.unionByName(new), "waiting-calls")
    done = calls.join(waiting, KEY, "left_anti").select(*KEY, F.lit(0).alias("level"))
    while not waiting.isEmpty():
        ready = done.select("conv_id", F.col("call_id").alias("used"), F.col("level").alias("used_level"))
        found = stored(
            uses.join(waiting, KEY, "left_semi").join(ready, ["conv_id", "used"], "left").groupBy(*KEY)
            .agg(F.max("used_level").alias("highest"), F.count_if(F.col("used_level").isNull()).alias("open"))
            .where("open = 0").select(*KEY, (F.col("highest") + 1).alias("level")), "ready-calls")
        if found.isEmpty():  # the rest uses calls that do not exist, or one another in a circle
            break
        done = stored(done.unionByName(found), "call-levels")
        waiting = stored(waiting.join(found, KEY, "left_anti"), "waiting-calls")
    return done


def _counted(df: DataFrame, *fields: str) -> DataFrame:
    """Every different row once, with ``n_rows`` and ``spare``.

    The earliest row of an identifier is the one that counts; its copies, later
    rows of the identifier and rows without one are spare.
    """
    rows = stored(df.select(F.col("conv_id").cast("long"), F.col("call_id").cast("string"),
                            F.col("turn").cast("long"), *fields)
                  .groupBy(*KEY, "turn", *fields).agg(F.count("*").alias("n_rows")), "tool-rows")
    first = rows.dropna(subset=KEY).groupBy(*KEY).agg(F.min(F.struct("turn", *fields)).alias("first"))
    counts = F.struct("turn", *fields).eqNullSafe(F.col("first"))
    left = F.col("n_rows") - counts.cast("long")
    return (first.select(*KEY, "first.*", F.lit(1).cast("long").alias("n_rows"), F.lit(False).alias("spare"))
            .unionByName(rows.join(stored(first, "first-tool-rows"), KEY, "left").where(left > 0)
                         .select(*KEY, "turn", *fields, left.alias("n_rows"), F.lit(True).alias("spare"))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call identifier of a conversation, and one per different row that is left over.

    ``calls`` has ``conv_id, call_id, turn, name, arguments`` (JSON text) and
    ``results`` has ``conv_id, call_id, turn, content``; other columns are
    ignored. ``schemas`` holds the JSON schema of each tool's arguments.

    Returned are ``conv_id, call_id, turn, level`` (records sorted by level and turn
    follow every call they use; level is null if that is impossible), ``status``,
    ``errors``, ``record`` (the canonical JSON) and ``n_rows``, the equal input rows it
    stands for. The status is ``linked``, ``no result`` or ``no call``. When an identifier
    repeats, the earliest call and the earliest result are linked, ties by content, and
    the others are ``repeated``; rows without an identifier are ``unidentified``.
    Arguments that are not JSON, hold half a character or are nested too deeply to be
    read are kept as text and named in ``errors``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices_by_bytes(whole, ARGUMENTS, TEXT_BYTES)):
            rows = batch.to_pylist()
            for row in rows:
                text = row["arguments"] or "{}"
                try:
                    value = json.loads(text)
                    arguments = canonical(value)
                    arguments.encode()  # fails on half a surrogate pair
                    errors = (schema_errors(value, schemas[row["name"]]) if row["name"] in schemas
                              else ["name: unknown tool"])
                    uses = sorted(used_results(value))
                except RecursionError:
                    arguments, errors, uses = canonical(text), ["arguments: nested too deeply"], []
                except ValueError:
                    arguments, errors, uses = canonical(text), ["arguments: not JSON"], []
                row.update(arguments=arguments, errors=errors, uses=uses)
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                *batch.schema, ("errors", pa.list_(pa.string())), ("uses", pa.list_(pa.string()))]))

    parsed = stored(_counted(calls, "name", "arguments").select(
        *KEY, "turn", "name", "arguments", "n_rows", "spare").mapInArrow(
        read, "conv_id long, call_id string, turn long, name string, arguments string, n_rows long, "
              "spare boolean, errors array<string>, uses array<string>"), "tool-calls")
    answers = stored(_counted(results, "content").withColumnRenamed("turn", "answered")
                     .withColumn("has_result", F.lit(True)), "tool-results")
    asked = parsed.where("not spare").drop("spare", "n_rows")
    linked = (asked.join(answers.where("not spare").drop("spare", "n_rows").hint("shuffle_hash"), KEY, "full")
              .join(_levels(asked), KEY, "left").withColumns({"spare": F.lit(False), "n_rows": F.lit(1).cast("long")}))
    everything = (linked.unionByName(parsed.where("spare"), allowMissingColumns=True)
                  .unionByName(answers.where("spare"), allowMissingColumns=True))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices_by_bytes(whole, ARGUMENTS, TEXT_BYTES)):
            rows = batch.to_pylist()
            for row in rows:
                called, spare, answered = row["errors"] is not None, row.pop("spare"), row.pop("has_result")
                if spare:
                    row["status"] = "unidentified" if None in (row["conv_id"], row["call_id"]) else "repeated"
                else:
                    row["status"] = "no call" if not called else "linked" if answered else "no result"
                row["errors"] = row["errors"] or []
                if called and not spare and row["level"] is None:
                    row["errors"].append("arguments: use a result that never comes")
                # The arguments are canonical already, and the names stand in order.
                row["record"] = (f'{{"arguments":{row.pop("arguments") or "null"},"id":{canonical(row["call_id"])},'
                                 f'"name":{canonical(row.pop("name"))},"result":{canonical(row.pop("content"))}}}')
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("call_id", pa.string()), ("turn", pa.int64()), ("level", pa.int32()),
                ("status", pa.string()), ("errors", pa.list_(pa.string())), ("record", pa.string()),
                ("n_rows", pa.int64())]))

    return everything.select(*KEY, F.coalesce("turn", "answered").alias("turn"), "name", "arguments", "level", "errors",
                             "content", "has_result", "spare", "n_rows").mapInArrow(
        write, "conv_id long, call_id string, turn long, level int, status string, errors array<string>, "
               "record string, n_rows long")
