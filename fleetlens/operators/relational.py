"""Relational operators: keyed log records, joins, cogroups, upserts, search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import jvm_split


def split_records(lines: DataFrame, line_col: str, sep: str, min_fields: int,
                  **fields: int) -> DataFrame:
    """Split lines (trailing separators dropped) and keep those with enough fields.

    ``fields`` maps output names to field positions, e.g. ``key=0, tel=1``.
    """
    parts = jvm_split(F.col(line_col), sep)
    # The split sits behind a one-row generator so the field-count filter is
    # not pushed below it, which would split every line twice.
    return (lines.select(F.col(line_col), F.inline(F.array(F.struct(parts.alias("_parts")))))
            .where(F.size("_parts") >= min_fields)
            .select(*[F.get("_parts", i).alias(n) for n, i in fields.items()],
                    F.col(line_col)))


def typed_records(lines: DataFrame, line_col: str, sep: str, schema: str) -> DataFrame:
    """Delimited lines as the columns of a declared schema, such as ``"account string, time long"``.

    Trailing separators are dropped, fields beyond the schema are ignored and
    lines with fewer fields are left out. A ``long`` must be 1 to 18 digits,
    else it is null; all other columns stay text.
    """
    fields = [part.split() for part in schema.split(",")]
    rows = split_records(lines, line_col, sep, len(fields), **{name: i for i, (name, _) in enumerate(fields)})
    return rows.select(*[F.when(F.col(name).rlike(r"^[0-9]{1,18}\z"), F.col(name).try_cast("long")).alias(name)
                         if kind == "long" else F.col(name) for name, kind in fields])


def latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, value: str,
                  out_time: str, span: int) -> DataFrame:
    """Each row with the key's last event not after it: its time and its smallest ``value``.

    Rows and events of a key are cut into spans of time. Within a span one
    ordered pass carries the last event along. Spans that begin without one
    take it from the newest earlier span that has any, found among one row per
    key and span. So no row is paired with more than one event, and a key with
    very many rows is spread over its spans.
    """
    cell = F.floor(F.col(time) / span)
    events = events.groupBy(key, time).agg(F.min(value).alias(value))
    both = (rows.withColumn("_event", F.lit(None).cast(f"struct<{out_time}:long,{value}:string>"))
            .unionByName(events.select(key, time, F.struct(F.col(time).alias(out_time), value).alias("_event")),
                         allowMissingColumns=True)
            .withColumn("_span", cell))
    inside = both.withColumn("_last", F.expr(
        f"last(_event, true) over (partition by `{key}`, _span order by `{time}`, _event is null "
        "rows between unbounded preceding and current row)"))
    newest = both.groupBy(key, "_span").agg(F.max("_event").alias("_event"))
    earlier = newest.select(F.col(key).alias("_key"), F.col("_span").alias("_in"), F.expr(
        f"last(_event, true) over (partition by `{key}` order by _span rows between unbounded preceding and 1 preceding)")
        .alias("_earlier"))
    last = F.coalesce("_last", "_earlier")
    return (inside.where(F.col("_event").isNull())
            .join(earlier, (F.col(key) == F.col("_key")) & (F.col("_span") == F.col("_in")))
            .select(*rows.columns, last.getField(out_time).alias(out_time), last.getField(value).alias(value)))


def key_by_first_field(lines: DataFrame, line_col: str = "line", sep: str = "\t",
                       value_name: str = "line") -> DataFrame:
    """``(key, <value_name>)``: the text before the first separator and the whole line."""
    return lines.select(F.substring_index(F.col(line_col), sep, 1).alias("key"),
                        F.col(line_col).alias(value_name))


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str,
            right_value: str, left_name: str, right_name: str) -> DataFrame:
    """One row per key on either side, with both sides' values as sorted lists.

    Both sides are tagged and unioned so a single shuffle groups them; a
    side without the key gives an empty list. A key's lists are as long as
    its values, so the row of a very hot key is large by nature.
    """
    tagged = (left.select(F.col(key).alias("key"), F.col(left_value).alias("_v"),
                          F.lit(True).alias("_left"))
              .unionByName(right.select(F.col(key).alias("key"),
                                        F.col(right_value).alias("_v"),
                                        F.lit(False).alias("_left"))))
    grouped = tagged.groupBy("key").agg(
        F.collect_list(F.when(F.col("_left"), F.col("_v"))).alias(left_name),
        F.collect_list(F.when(~F.col("_left"), F.col("_v"))).alias(right_name))
    return grouped.select("key", F.array_sort(left_name).alias(left_name),
                          F.array_sort(right_name).alias(right_name))


def render_cogroup(grouped: DataFrame, left_name: str, right_name: str,
                   out: str = "report") -> DataFrame:
    """``key --- `` then `` -A- v`` per left value and `` -B- v`` per right value."""
    def tagged(c: str, tag: str) -> Column:
        return F.array_join(F.transform(F.col(c), lambda v: F.concat(F.lit(tag), v)), "")
    return grouped.select(
        "key", F.concat(F.col("key"), F.lit(" --- "), tagged(left_name, " -A- "),
                        tagged(right_name, " -B- ")).alias(out))


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def match_updates(base: DataFrame, updates: DataFrame, key: str,
                  prefix: str = "base_") -> DataFrame:
    """Every update row with the base rows of the same key (right outer join).

    Base columns carry ``prefix``; an update with no match (or a null key)
    gets nulls. Base rows without an update give nothing.
    """
    b = prefixed(base, prefix)
    return b.join(updates, b[prefix + key] == updates[key], "right")


def latest_per_key(base: DataFrame, updates: DataFrame, key: str, order_col: str,
                   source_col: str = "source") -> DataFrame:
    """One row per non-null key: the newest row, an update winning a tie.

    ``max_by`` over a struct is partially aggregated on the map side, so a
    key listed millions of times still shuffles one row per task.
    """
    cols = base.columns
    both = (base.select(*cols, F.lit("base").alias(source_col), F.lit(0).alias("_rank"))
            .unionByName(updates.select(*cols, F.lit("update").alias(source_col),
                                        F.lit(1).alias("_rank")))
            .where(F.col(key).isNotNull()))
    winner = F.max_by(F.struct(*cols, source_col), F.struct(order_col, "_rank"))
    return (both.groupBy(key).agg(winner.alias("_w"))
            .select(*[F.col("_w").getField(c).alias(c) for c in cols + [source_col]]))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else None.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return None


def lookup_join(fact: DataFrame, dim: DataFrame, condition, how: str = "left",
                max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Enrich ``fact`` from ``dim``, broadcasting ``dim`` only when it is small.

    Past the row bound the join falls back to a shuffled join, which AQE
    may still turn into a broadcast once it sees the real sizes.
    """
    small = bounded_broadcast(dim, max_broadcast_rows)
    side = small if small is not None else dim
    return fact.join(side, condition(fact, side) if callable(condition) else condition, how)


def render_row(df: DataFrame) -> Column:
    """A row as ``[v1,v2,...]`` with null as 'null' and Spark's text casts."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def search_rows(df: DataFrame, needle: str) -> DataFrame:
    """Rows whose rendering contains ``needle`` (case-sensitive literal)."""
    return df.where(render_row(df).contains(F.lit(needle)))


def run_sql(spark, text: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``text``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
