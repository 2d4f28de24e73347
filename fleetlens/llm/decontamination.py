"""Benchmark passages in training documents, also with other numbers or names.

Words become a template: numbers, names and units are replaced by a typed
placeholder. Windows of five template words are hash-joined with those of the
benchmark, and the values behind the placeholders must map one to one, so that
"Anna has 3 kg" and "Peter has 7 kg" are the same question with other values.
A text may hold a question several times, each time with other values, so they
are compared within each place where an item seems to begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.llm.common import NOT_A_WORD, stored, words_of

#: Words in a window and the share of an item's windows that a document must hold.
WINDOW, SIMILARITY = 5, 0.8
#: Words in a row that are reported whatever their share of the item.
RUN = 13
#: In place of where a copy begins: all windows of the document together.
WHOLE = -1 << 62
#: A table of benchmark windows up to this size is sent to every task; a larger one is joined by shuffling.
BROADCAST_BYTES = 64 << 20

#: Units that may follow a number.
UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "inch", "inches", "foot", "feet",
         "mile", "miles", "pound", "pounds", "dollar", "dollars", "euro", "euros", "percent", "second", "seconds",
         "minute", "minutes", "hour", "hours", "day", "days", "meter", "meters", "liter", "liters"]

#: A capitalised word inside a sentence, one elsewhere, and the marks put before them.
_NAME, _MARK = r"(?<=[a-z0-9,;:] )([A-Z][a-z])", "\x01"
_START, _START_MARK = r"(?<![A-Za-z0-9\x01])([A-Z][a-z])", "\x02"
_BETWEEN = NOT_A_WORD.replace(r"\x00-", r"\x00\x03-")
#: A comma or point inside a number, and a character of words that stands for it.
_POINT, _JOINT = r"(?<=[0-9])[.,](?=[0-9])", "\u00b7"


def _template(words: Column) -> Column:
    """The words with '#' and a type in place of each value."""
    typed = F.transform(words, lambda w: F.when(w.startswith(_MARK), "#name").when(w.between("0", ":"), "#number").otherwise(w))
    unit = lambda w, i: F.when((i > 0) & w.isin(UNITS) & (F.get(words, i - 1).between("0", ":")), "#unit").otherwise(w)
    return F.when(F.array_min(words) < ":", F.transform(typed, unit)).otherwise(words)


def template_windows(rows: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """(id, at, key, plain_key) for every window of template words, with all words and the template of the text.

    A word that is a name inside a sentence, and never a small word, is one at
    the start of a sentence too. What else a text says can thus change its
    template, so it also has the windows in which such words stay as they are;
    `plain_key` is the key of that one.
    A number with commas or points is one word. Texts with fewer words than
    `window` have no window.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), _POINT, _JOINT)
    text = F.regexp_replace(F.regexp_replace(text, _NAME, _MARK + "$1"), _START, _START_MARK + "$1")
    marked = F.col("marked")
    of = lambda mark: F.transform(F.filter(marked, lambda w: w.startswith(mark)), lambda w: F.substring(w, 2, 1 << 30))
    as_name = lambda w: F.when(w.startswith(_START_MARK) & F.array_contains("names", F.substring(w, 2, 1 << 30)),
                               F.concat(F.lit(_MARK), F.substring(w, 2, 1 << 30))).otherwise(w)
    unmarked = lambda words: F.transform(words, lambda w: F.ltrim(w, F.lit(_START_MARK)))
    with_names = F.when(F.size("names") > 0, unmarked(F.transform(marked, as_name)))
    at = F.explode(F.when(F.size("words") >= window, F.sequence(F.lit(0), F.size("words") - window)))
    key = lambda words: F.xxhash64(*[F.get(words, F.col("at") + k) for k in range(window)])
    return (rows.select(F.col(id_col).alias("id"), words_of(text, _BETWEEN).alias("marked"))
            .select("id", "marked", F.array_except(F.array_intersect(of(_MARK), of(_START_MARK)), marked).alias("names"))
            .select("id", F.transform(marked, lambda w: F.ltrim(w, F.lit(_MARK + _START_MARK))).alias("words"),
                    _template(unmarked(marked)).alias("plain"), _template(with_names).alias("named"))
            .select("id", "words", "plain", F.explode(F.array_compact(F.array("plain", "named"))).alias("template"))
            .select("*", at.alias("at")).select("*", key("template").alias("key"), key("plain").alias("plain_key")))


def slots_at(window: int = WINDOW) -> Column:
    """The values behind the window's placeholders, tab-separated; nothing between the tabs for other words."""
    at = lambda k: F.col("at") + k
    return F.concat_ws("\t", *[F.when(F.get("template", at(k)).startswith("#"), F.get("words", at(k))).otherwise("") for k in range(window)])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                            similarity: float = SIMILARITY, run: int = RUN, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Documents that hold a benchmark item or a long part of one, one row for each pair.

    A document must hold the share `similarity` of the item's windows, or `run`
    of its words in a row. As one changed word breaks several windows, at least
    `run` words that make up that share of the item's words are enough too.

    Returns doc_id, item_id, n_windows (different windows of the item), n_found
    (those in the document), similarity (their share), exact (all values are the item's own) and first_word (where the first match
    begins). A window counts if its values fit the others': each value of the
    item stands for one value in the same copy of it. Of several copies the
    fullest is reported; pieces that lie far apart count as one copy too. Null
    and empty texts and items of fewer than `window` words match nothing;
    repeated rows count once.
    """
    items = template_windows(benchmark, item_col, item_text_col, window).select(
        F.col("id").alias("item_id"), "key", "plain_key", slots_at(window).alias("item_slots"), F.col("at").alias("item_at"),
        F.size("words").alias("item_words")).distinct()
    items = stored(items, "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.count_distinct("plain_key").alias("n_windows"), F.max("item_words").alias("item_words"))
    windows = template_windows(docs, id_col, text_col, window).withColumnRenamed("id", "doc_id").drop("plain", "plain_key")
    if items.count() * 100 <= broadcast_bytes:
        found = windows.join(F.broadcast(items), "key").withColumn("slots", slots_at(window))
    else:
        found = windows.select("doc_id", "at", "key", slots_at(window).alias("slots")).join(items, "key")
    # A copy's windows agree in where the item begins, but for words put in or left out: up to a quarter of
    # the item. Places overlap by half, so each copy lies whole in one; WHOLE stands for the whole document.
    place = F.floor((F.col("at") - F.col("item_at")) / F.greatest(F.floor(F.col("item_words") / 4), F.lit(1)))
    found = stored(found.select("doc_id", "item_id", "key", "plain_key", "item_slots", "slots", "at", "item_at", F.explode(F.array(F.lit(WHOLE), place, place - 1)).alias("place"))
                   .withColumn("item_at", F.when(F.col("place") != WHOLE, F.struct((F.col("at") - F.col("item_at")).alias("start"), "item_at")))
                   .groupBy("doc_id", "item_id", "place", "item_at", "key", "plain_key", "item_slots", "slots").agg(F.min("at").alias("at")), "shared-windows")
    copy = ["doc_id", "item_id", "place"]

    blank = "\t" * (window - 1)
    pairs = F.explode(F.arrays_zip(F.split("item_slots", "\t").alias("mine"), F.split("slots", "\t").alias("theirs")))
    values = (found.filter(F.col("item_slots") != blank).select(*copy, "key", "slots", "item_slots", pairs.alias("pair"))
              .select("*", "pair.mine", "pair.theirs").filter("mine <> ''"))
    # The value that most windows give to a slot is taken for the copy's.
    chosen = (values.groupBy(*copy, "mine", "theirs").agg(F.count_distinct("key").alias("n"))
              .groupBy(*copy, "mine").agg(F.max_by("theirs", F.struct("n", F.col("theirs") == F.col("mine"), "theirs")).alias("chosen")))
    unfit = (values.join(chosen, [*copy, "mine"]).filter("theirs <> chosen")
             .select(*copy, "key", "slots", "item_slots").distinct())
    fit = found.join(unfit, [*copy, "key", "slots", "item_slots"], "left_anti")
    # Windows of a copy in order; those next to each other make a run.
    step = lambda state, x: F.struct(x.alias("last"), F.when(
        (x.start == state.last.start) & (x.item_at == state.last.item_at + 1), state.length + 1).otherwise(1).alias("length"))
    longest = F.aggregate(
        "parts", F.struct(F.struct(F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("item_at")).alias("last"),
                          F.lit(0).alias("length"), F.lit(0).alias("most")),
        lambda state, x: F.struct(*[step(state, x)[c].alias(c) for c in ("last", "length")],
                                  F.greatest(state.most, step(state, x).length).alias("most")), lambda state: state.most)
    covered = F.size(F.array_distinct(F.flatten(F.transform("parts", lambda x: F.sequence(x.item_at, x.item_at + window - 1)))))
    copies = (fit.groupBy(*copy).agg(
                  F.count_distinct("plain_key").alias("n_found"), F.bool_and(F.col("slots") == F.col("item_slots")).alias("exact"),
                  F.min("at").alias("first_word"), F.sort_array(F.collect_set("item_at")).alias("parts"))
              .join(sizes, "item_id").withColumn("similarity", F.col("n_found") / F.col("n_windows"))
              .filter((F.col("similarity") >= similarity) | (longest + window - 1 >= run)
                      | (covered >= F.greatest(F.lit(run), F.col("item_words") * similarity))))
    best = F.max_by(F.struct("n_windows", "n_found", "similarity", "exact", "first_word"), F.struct("n_found", "exact", -F.col("first_word")))
    return copies.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
