"""Quality rules of documents as one projection built from a threshold table.

Every measure is a column expression over the whole text, every rule a row of ``RULES``.  Both are
compiled into a single projection; no user function takes part.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: Measure, least and greatest value of a document that is kept; None leaves a side open.
RULES = [
    ("mean_word_length", 2.0, 14.0),
    ("symbols_per_word", None, 0.1),
    ("shouts_per_word", None, 0.3),
    ("stop_word_share", 0.03, None),
    ("duplicate_line_share", None, 0.5),
]

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish, Swedish, Turkish, Czech and Indonesian.
STOP_WORDS = (
    "the of and to in is that for it was on are as with he be at by this from a an or not have "
    "der die das und ist nicht ein eine zu den mit von dem des sich auf für im auch es "
    "le la les des et est un une du que qui dans pour en au par sur il ne pas "
    "el los las de y que es por con para una del se lo como más no su al "
    "il di che è per non sono con della os as do da em um é não het een van dat op te zijn "
    "i w z na nie się jest to że och att det som på är av ve bir bu için ile je si ale yang dan ini untuk"
).split()
STOP_WORDS += [word.capitalize() for word in STOP_WORDS]

WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOL = r"[#*$%&|<>]"
#: Bits that hold a place in a text; a text can't have more words.
PLACES = (1 << 30) - 1


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more.

    Sorted numbers made of a window's leading hash bits and its place bring equal windows side by side.
    Only such windows are compared by their full hash; each repeated one then counts the words up to the
    next repeated one, three at most.
    """

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def beside(ordered: Column, part: Callable[[Column], Column]) -> Column:
        return F.filter(
            ordered, lambda x, k: (part(x) == part(F.get(ordered, k - 1))) | (part(x) == part(F.get(ordered, k + 1)))
        )

    def repeated(likely: Column) -> Column:
        full = F.transform(likely, lambda x: x.bitwiseAND(PLACES).cast("int"))
        full = F.sort_array(F.transform(full, lambda i: F.struct(window(i).alias("hash"), i.alias("place"))))
        return F.sort_array(F.transform(_bind(full, lambda x: beside(x, lambda y: y["hash"])), lambda x: x["place"]))

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda p, k: F.least(F.lit(3), F.get(places, k + 1) - p))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    packed = F.sort_array(F.transform(starts, lambda i: window(i).bitwiseAND(~PLACES).bitwiseOR(i.cast("long"))))
    likely = _bind(packed, lambda x: beside(x, lambda y: y.bitwiseAND(~PLACES)))
    count = _bind(likely, lambda x: F.when(F.size(x) == 0, 0).otherwise(_bind(repeated(x), covered)))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(count)


def measures(text: Column) -> Column:
    """Counts of a text that is not null, as a struct."""
    trimmed = F.trim(text, F.lit(SPACE_CHARS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counted(w: Column, x: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
            F.size(x).alias("n_lines"),
            F.size(F.filter(w, lambda word: word.isin(STOP_WORDS))).alias("n_stop_words"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("n_shouts"),
        )

    return _bind(words, lambda w: _bind(lines, lambda x: counted(w, x)))


def mostly_latin(text: Column) -> Column:
    """Whether at least half of a text's letters are Latin, as those of the stop words."""
    return 2 * F.regexp_count(text, F.lit(r"\p{IsLatin}")) >= F.regexp_count(text, F.lit(r"\p{L}"))


def judge_quality(documents: DataFrame, rules: list[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): its counts, the ratios of ``rules``, base_failed and kept.

    Base limits: 50 words or more, and at most half of the words in repeated three-word windows.  A document
    that meets them is kept if every ratio lies between the limits of its rule.  The share of stop words counts
    only for texts in Latin script.

    A null, empty or blank text has no words and fails.  Texts of any length are counted whole.  Repeated rows get equal results; an empty table gives none.
    """
    m = F.col("m")
    ratios = {
        "mean_word_length": F.try_divide(m["word_chars"], m["n_words"]),
        "symbols_per_word": F.try_divide(m["n_symbols"], m["n_words"]),
        "shouts_per_word": F.try_divide(m["n_shouts"], m["n_words"]),
        "stop_word_share": F.try_divide(m["n_stop_words"], m["n_words"]),
        "duplicate_line_share": F.try_divide(m["n_dup_lines"], m["n_lines"]),
    }
    failed = (m["n_words"] < FEWEST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    limits = [ratios[name] >= low for name, low, _ in rules if low is not None and name != "stop_word_share"]
    # the script is looked at only where stop words are few
    limits += [F.when(ratios[name] >= low, True).otherwise(~F.col("latin")) for name, low, _ in rules if low is not None and name == "stop_word_share"]
    limits += [ratios[name] <= high for name, _, high in rules if high is not None]
    few = min((low for name, low, _ in rules if name == "stop_word_share" and low is not None), default=0.0)
    latin = F.when(m["n_stop_words"] >= few * m["n_words"], True).otherwise(mostly_latin(text))
    return documents.select("doc_id", "text", measures(text).alias("m")).select("doc_id", "m", latin.alias("latin")).select(
        "doc_id", *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        *(ratios[name].alias(name) for name, _, _ in rules),
        failed.alias("base_failed"),
        F.when(failed, False).otherwise(reduce(Column.__and__, limits, F.lit(True))).alias("kept"),
    )


def run_judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document of the ``documents`` table."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
