"""Line-first cleaning: judge each line, drop those that fail, then reject texts that lost too much.

Everything happens within the row, in Spark's own expressions: no text is
shuffled, and a document's cost grows with its own length only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import SPACE, let, packed, unpacked, words_of

#: Marks that a sentence ends with, closing quotes and brackets included.
SENTENCE_END = r"[.!?:;…。！？\"”’')\]]\s*$"
#: A line of this many words or more needs no mark at its end: it may be a wrapped sentence.
LONG_LINE_WORDS = 10
#: Symbols that prose holds few of, and the most of them that a line may have for each word.
SYMBOL, SYMBOLS_PER_WORD = r"[#*$%&|<>]", 0.5
#: Menus and links: separators between short labels.
NAVIGATION = r"(?i)(\s[|»›>/]\s.*){2,}|^\s*(home|menu|login|log in|sign in|sign up|next|previous|back to top|read more|share this|skip to content)\W*$"
#: Phrases of page furniture.
BOILERPLATE = (r"(?i)all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|use of cookies|"
               r"enable javascript|lorem ipsum|subscribe to our newsletter|click here|powered by")
#: A document needs this many words, ...
MIN_WORDS = 50
#: ... at most this share of them in repeated three-word windows, ...
MAX_REPEATED = 0.5
#: ... and at least this share of them in lines that pass.
MIN_KEPT_WORDS = 0.5


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    The windows are sorted with their positions, so equal ones are neighbours.
    """
    def count(ws: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(ws) - 3), lambda i: F.struct(
            F.concat_ws(" ", F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)).alias("window"), i.alias("at")))
        return let(F.sort_array(windows), lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda w, i: (w["window"] == F.get(s, i - 1)["window"]) | (w["window"] == F.get(s, i + 1)["window"])),
            lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))))

    return let(words, lambda ws: F.when(F.size(ws) < 4, F.lit(0)).otherwise(count(ws))).cast("long")


def line_passes(line: Column) -> Column:
    """Whether a line is prose: not a menu, not boilerplate, not mostly symbols, not a loose fragment."""
    n_words = F.size(words_of(line))
    ends = line.rlike(SENTENCE_END) | (n_words >= LONG_LINE_WORDS)
    return ends & (F.regexp_count(line, F.lit(SYMBOL)) <= n_words * SYMBOLS_PER_WORD) & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE)


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with its measures, the verdict ``kept`` and ``clean_text``, the lines that pass.

    Measures: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an earlier
    line), ``n_repeat_words`` and ``n_kept_words`` (words in passing lines).
    ``base_failed`` tells that a text is too short or too repetitive to be
    worth judging by lines.

    A null or empty text has no words and fails. Lines without a word are
    neither judged nor kept. Repeated rows are judged alike. Input columns of
    the same names are replaced.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = packed(docs, F.coalesce(F.col("text"), F.lit("")).alias("text") if "text" in docs.columns else F.lit("").alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    passing = F.filter("lines", line_passes)
    measured = (rows.select("doc", "text", words_of(text).alias("words"), lines.alias("lines"))
                .select("doc", "text", "lines", F.size("words").cast("long").alias("n_words"),
                        repeated_words(F.col("words")).alias("n_repeat_words"),
                        F.array_join(passing, "\n").alias("clean_text"))
                .select("*", (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
                        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                        F.size(words_of(F.col("clean_text"))).cast("long").alias("n_kept_words")))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words", "clean_text")
    return unpacked(measured, docs.columns, **{n: F.col(n) for n in names}, base_failed=failed,
                    kept=~failed & (F.col("n_kept_words") >= MIN_KEPT_WORDS * F.col("n_words")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of every document."""
    return clean_lines(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_kept_words")
