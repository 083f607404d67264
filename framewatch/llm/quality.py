"""Documents kept or rejected by rules whose limits follow the data.

A fixed cutoff that suits English news rejects German forums. Here every rate of
a document (symbols, capitals, repeated lines and words, word length) is compared
with what is usual for its language and source. What is usual comes from quantile
sketches, one for each rate and group; sketches of small groups are merged into
the language's and those into the sketch of everything. A limit's distance from
the median follows the spread of the group's middle, which junk at the edges does
not widen, so ordinary documents pass however a source writes. Short texts scatter
more and have wider limits, and a single repeated line condemns no text.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewatch.llm.texts import WORD

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words
REACH = 4.0  # a limit's distance from the median, in distances of the low decile or the upper quartile from it
GROUP_DOCS = 300  # documents for limits of a group's own

#: Rates and the least distance of their limits from the median, for groups in which most documents have the same rate.
RATES = {"symbol_rate": 0.15, "capital_rate": 0.05, "dup_line_rate": 0.3, "repeat_rate": 0.2, "word_length": 1.0}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it.

    A plain column would be computed again for every element wherever the
    optimizer moves an expression that uses it inside a lambda.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more.

    Where window hashes repeat, they are sorted with their positions, so equal
    ones meet; each repeated window then covers the words up to the next one, three
    at most.
    """
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def again(windows: Column) -> Column:
        same = lambda w, i: F.coalesce(w["h"] == F.get(windows, i)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(windows, lambda w, i: same(w, i + 1) | same(w, i - 1)), lambda w: w["i"]))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).alias("last"))
        step = lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(3))).alias("n"), i.alias("last"))
        return F.aggregate(places, start, step)["n"]

    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    some = lambda h: covered(_let(placed(h), again))
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(some(h)))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``stats`` of counts over the whole text; zeros for null and empty texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    of_lines = lambda x: F.struct(F.size(x).cast("bigint").alias("n"), F.size(F.array_distinct(x)).cast("bigint").alias("distinct"))
    stats = lambda words, line: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (line["n"] - line["distinct"]).alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        line["n"].alias("n_lines"),
    )
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    counted = _let(words, lambda w: _let(_let(lines, of_lines), lambda line: stats(w, line)))
    return docs.select(*[c for c in docs.columns if c != "stats"], counted.alias("stats"))


def _rates() -> dict[str, Column]:
    share = lambda a, b: F.coalesce(F.try_divide(F.col("stats")[a], F.col("stats")[b]), F.lit(0.0))
    return {
        "symbol_rate": share("n_symbols", "n_words"),
        "capital_rate": share("n_capitals", "word_chars"),
        "dup_line_rate": share("n_dup_lines", "n_lines"),
        "repeat_rate": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }


def usual_rates(judged: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(_lang, _source, _usual)``: low decile, median and upper quartile of every rate by language and source.

    ``judged`` has the columns ``stats`` and ``base_failed``; texts that fail the fixed
    rules don't count. A group of fewer than ``GROUP_DOCS`` documents has its
    language's values, or those of all documents where the language is as small.
    Null is a language or source like any other.
    """
    rates = _rates()
    counted = lambda c: F.when(~F.col("base_failed"), c)
    groups = judged.groupBy(F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source")).agg(
        F.count(counted(F.lit(1))).alias("n"), *[F.kll_sketch_agg_double(counted(c)).alias(r) for r, c in rates.items()]
    )
    lang, everything = Window.partitionBy("_lang"), Window.partitionBy()

    def usual(rate: str) -> Column:
        merged = F.kll_merge_agg_double(rate)
        sketch = F.when(F.col("n") >= GROUP_DOCS, F.col(rate)).when(F.sum("n").over(lang) >= GROUP_DOCS, merged.over(lang))
        some = F.when(F.sum("n").over(everything) > 0, sketch.otherwise(merged.over(everything)))
        return F.kll_sketch_get_quantile_double(some, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.75))).alias(rate)

    return groups.select("_lang", "_source", F.struct(*map(usual, rates)).alias("_usual"))


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``docs`` with ``stats``, ``base_failed`` and ``kept``.

    Texts of fewer than ``MIN_WORDS`` words, and those with more than
    ``MAX_REPEATED`` percent of their words in repeated windows, fail the fixed
    rules (``base_failed``). The others are kept unless a rate lies outside its
    limits. Null and empty texts fail. Columns of ``docs`` with these names are
    replaced.
    """
    stats = F.col("stats")
    failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED * stats["n_words"])
    judged = text_statistics(docs, text_col).withColumn("base_failed", failed)
    usual = usual_rates(judged, lang_col, source_col)
    same = F.col(lang_col).eqNullSafe(F.col("_lang")) & F.col(source_col).eqNullSafe(F.col("_source"))
    scatter = 1 + F.sqrt(F.try_divide(F.lit(MIN_WORDS), stats["n_words"]))
    one_line = F.when(stats["n_dup_lines"] > 0, F.try_divide(F.lit(1), stats["n_lines"])).otherwise(F.lit(0.0))
    spared = {"dup_line_rate": one_line, "repeat_rate": 2 * one_line}  # both copies count as repeated words
    outside = []
    for rate, value in _rates().items():
        low, middle, high = (F.col("_usual")[rate][i] for i in range(3))
        width = F.greatest(REACH * F.greatest(middle - low, high - middle) * scatter, F.lit(RATES[rate]))
        outside.append(F.abs(value - middle) > width + spared.get(rate, F.lit(0.0)))
    # One value, not a conjunction: a filter on part of it would compute the statistics a second time.
    kept = F.greatest(F.col("base_failed"), *outside) == F.lit(False)
    return judged.join(usual, same, "left").withColumn("kept", kept).drop("_lang", "_source", "_usual")
