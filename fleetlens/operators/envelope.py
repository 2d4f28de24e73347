"""Collector log envelopes.

A collector line is ``source TAB receive_ms TAB json``. The JSON is
``{"head": {...}, "body": {...}}``; only ``body`` carries data. This module
splits lines, parses the JSON once with a narrow all-text schema, and says
why a line is rejected.

Validity, in order of the tests:

* ``fields`` - after trailing TABs are dropped, the line does not split into
  exactly three TAB fields;
* ``json`` - the third field, trimmed of characters up to U+0020, is not a
  JSON object;
* ``body`` - the object has no ``body``, or ``body`` is not an object.

The parse is done by ``from_json`` in permissive mode. A field whose JSON
type does not fit the schema is nulled on its own and the rest of the record
is kept. Such a record is also flagged in a corrupt-record column. Only for
flagged rows is the text checked a second time, to tell "not an object" from
"object with odd fields", and is a list that was nulled for one odd element
read again element by element, so that its valid neighbours stay. There, a
text that itself holds an object is read like that object.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.text import jvm_split, trim_controls

S = T.StringType()

# The app record of an inventory message; every leaf is text.
APP_FIELDS = ("pkg_name", "app_name", "ver_name", "cert_md5", "ver_code",
              "cert_issure", "md5", "type", "install_time", "update_time")
APP_STRUCT = T.StructType([T.StructField(f, S) for f in APP_FIELDS])


def body_schema(*fields: T.StructField) -> T.StructType:
    """The body struct of a job: the outer fields it reads, all nullable."""
    return T.StructType(list(fields))


# Body of inventory jobs. An element of body.data is an app (apkinfo) or a
# sub-message with its own flag, type, times and apps (multi_message); one
# union struct covers both.
APPS_BODY = body_schema(
    T.StructField("protol_type", S), T.StructField("agent_id", S),
    T.StructField("udid", S), T.StructField("apk_flag", S),
    T.StructField("data", T.ArrayType(T.StructType(
        [T.StructField(f, S) for f in APP_FIELDS]
        + [T.StructField("protol_type", S), T.StructField("apk_flag", S),
           T.StructField("data", T.ArrayType(APP_STRUCT))]))))

# Body of start-up messages: items with a rom_file map of path to md5.
ROM_BODY = body_schema(
    T.StructField("protol_type", S), T.StructField("agent_id", S),
    T.StructField("udid", S),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("protol_type", S),
        T.StructField("rom_file", T.MapType(S, S))]))))

# Body of jobs that only need the device.
DEVICE_BODY = body_schema(T.StructField("udid", S))

CORRUPT_COL = "_unparsed"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COL,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def envelope_schema(body: T.StructType, key: str) -> T.StructType:
    """Schema of a payload in a list of its own, followed by a list with an end mark (see ``_envelope``)."""
    element = T.StructType([T.StructField("body", body), T.StructField(key, S)])
    return T.StructType([T.StructField(key, T.ArrayType(T.ArrayType(element))), T.StructField(CORRUPT_COL, S)])


def _objects(texts: Column, element: T.StructType) -> Column:
    """The JSON objects among ``texts``, with the same done for lists of objects in them."""
    def read(text: Column) -> Column:
        found = F.from_json(text, element, _JSON_OPTIONS)
        for f in element:
            if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
                inner = F.from_json(text, f"{f.name} array<string>", _JSON_OPTIONS).getField(f.name)
                found = found.withField(f.name, F.coalesce(found.getField(f.name),
                                                           _objects(inner, f.dataType.elementType)))
        return found
    return F.transform(F.filter(texts, lambda t: F.json_object_keys(t).isNotNull()), read)


def _envelope(payload: Column, body: T.StructType) -> Column:
    """One-element array of ``(body, is_object)`` for a payload.

    The parser reads the first JSON value and ignores what follows. So the
    payload is put into ``{key: [[payload], [{key: "end"}]]}``. Text after its
    object, or text that closes these lists and opens others, then changes
    their sizes or hides the end mark. The key is random, so that no sender
    can imitate it.
    """
    key = f"_{uuid.uuid4().hex}"
    listed = F.concat(F.lit(f'{{"{key}":[['), payload, F.lit(f'],[{{"{key}":"end"}}]]}}'))

    def look(parsed: Column) -> Column:
        flagged = parsed.getField(CORRUPT_COL).isNotNull()
        lists = parsed.getField(key)
        alone, end = F.get(lists, F.lit(0)), F.get(lists, F.lit(1))
        first = F.get(alone, F.lit(0))
        is_object = ((F.size(lists) == 2) & (F.size(alone) == 1) & first.isNotNull() & payload.endswith("}")
                     & (F.get(end, F.lit(0)).getField(key) == "end")
                     & (~flagged | F.json_object_keys(listed).isNotNull()))
        found = first.getField("body")
        if "data" in body.fieldNames():
            element = body["data"].dataType.elementType
            data = found.getField("data")
            spoilt = data.isNull()
            if "data" in element.fieldNames():
                spoilt |= F.exists(data, lambda e: (e.getField("protol_type") == "apkinfo") & e.getField("data").isNull())
            texts = F.from_json(payload, "body struct<data array<string>>", _JSON_OPTIONS).getField("body").getField("data")
            found = F.when(flagged & found.isNotNull() & spoilt,
                           found.withField("data", _objects(texts, element))).otherwise(found)
        return F.struct(found.alias("body"), F.coalesce(is_object, F.lit(False)).alias("is_object"))

    return F.transform(F.array(F.from_json(listed, envelope_schema(body, key), _JSON_OPTIONS)), look)


def classify_lines(lines: DataFrame, body: T.StructType = DEVICE_BODY,
                   value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line as ``(*keep, source, body, reason)``.

    ``reason`` is null for a valid envelope, else the first failed test.
    The JSON is parsed once per line. The parse sits behind a one-row
    generator so that a later filter on its result cannot be pushed below
    it, which would make Spark parse the text again for the filter.
    """
    parts = jvm_split(F.col(value_col), "\t")
    split = lines.select(
        *keep,
        F.size(parts).alias("_fields"),
        trim_controls(F.get(parts, 0)).alias("source"),
        trim_controls(F.get(parts, 2)).alias("_payload"))
    parsed = split.select(*keep, "_fields", "source", F.explode(_envelope(F.col("_payload"), body)).alias("_parsed"))
    p = F.col("_parsed")
    reason = (F.when(F.col("_fields") != 3, F.lit("fields"))
              .when(~p.getField("is_object"), F.lit("json"))
              .when(p.getField("body").isNull(), F.lit("body")))
    return parsed.select(*keep, "source", p.getField("body").alias("body"),
                         reason.alias("reason"))


class RejectedLine(ValueError):
    """A line that strict parsing does not accept."""


def require_valid_lines(lines: DataFrame, value_col: str = "value", file_col: str = "file_name",
                        line_col: str = "line_no") -> None:
    """Raise ``RejectedLine`` if any line is not a valid envelope, naming the first one.

    First is the smallest line number of the first file by name. One pass
    over the lines, of which only that one reaches the driver.
    """
    bad = classify_lines(lines, DEVICE_BODY, value_col, (file_col, line_col)).where(F.col("reason").isNotNull())
    first = bad.agg(F.min(F.struct(F.col(file_col).alias("file"), F.col(line_col).alias("line"), "reason"))
                    .alias("first")).first()["first"]
    if first:
        raise RejectedLine(f"{first.file}, line {first.line}: no valid envelope ({first.reason})")


def parse_envelopes(lines: DataFrame, body: T.StructType = APPS_BODY, value_col: str = "value",
                    keep: tuple[str, ...] = (), on_error: str = "drop") -> DataFrame:
    """Valid lines as ``(*keep, source, body)``.

    Rejected lines are dropped. With ``on_error='fail'`` the job that reads
    the result fails at one, naming its ``keep`` columns (such as file and
    line) and the reason; ``require_valid_lines`` checks beforehand.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    classified = classify_lines(lines, body, value_col, keep)
    valid = F.col("reason").isNull()
    if on_error == "fail":
        where = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in keep]
        message = F.concat(F.lit("no valid envelope: "), F.concat_ws(", ", *where, "reason"))
        valid = F.when(valid, True).otherwise(F.raise_error(message).cast("boolean"))
    return classified.where(valid).drop("reason")
