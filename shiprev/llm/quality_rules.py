"""Quality rules whose thresholds follow from the corpus, per language and source.

A text is measured by shares of its words and lines: symbols, repeated lines, repeated
passages, words said twice in a row, and the mean length of words. Each language and source
has a quantile sketch per measure: counts in buckets whose bounds grow by a constant factor.
Sketches merge by adding counts, in any order and with the same result, so a source with few
documents uses the sketch of its language, or that of the corpus. A text fails a measure
that lies far outside the middle half of its group.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiprev.llm.texts import with_text_columns
from shiprev.storage import stored

SYMBOLS = b"#*$%&|<>"
#: Words in a window whose repetition counts.
REPEAT_WORDS = 8
#: Measures, with the least spread that a group is taken to have in them. Where half of all
#: texts have no symbol at all, this keeps a single symbol from standing out.
SPREADS = {"symbols": 0.05, "repeated_lines": 0.15, "repeated_words": 0.1, "stutter": 0.05, "word_length": 1.0}
#: Measures that may also be too low.
TWO_SIDED = {"word_length"}
#: A measure fails beyond the quartiles by so many times the distance between them.
FENCE = 3.0
#: Quantiles are exact up to this factor.
GROWTH = 1.02
#: A sketch of fewer texts gives way to that of its language, then to that of the corpus.
LEAST_TEXTS = 200
#: Fixed rules, checked first: the least words, and the most percent in repeated passages.
LEAST_WORDS, MOST_REPEATED = 20, 30
_SPACE = bytes([32, *range(9, 14)])
_CONTINUATION = bytes(range(0x80, 0xC0))


def repeats(words: list[bytes], size: int = REPEAT_WORDS) -> tuple[int, int]:
    """Words inside windows of ``size`` words that occur twice or more; words said again at once."""
    if len(words) < 2:
        return 0, 0
    number: dict[bytes, int] = {}
    runs = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    stutter = int((runs[1:] == runs[:-1]).sum())
    # Runs of 1, 2, 4 ... words get equal numbers if they are equal; the last two overlap
    # where the size is no power of two.
    width, counts = 1, np.bincount(runs)
    while width < size and len(runs) > 1 and len(counts) < len(runs):
        step = min(width, size - width)
        pairs = runs[:-step] * len(counts) + runs[step:]
        _, runs, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        width += step
    if width < size or len(counts) == len(runs):
        return 0, stutter
    again = np.flatnonzero(counts[runs] > 1)
    edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + size, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum()), stutter


def measures(text: bytes) -> tuple[int, int, int, int, int, int, int]:
    """Counts of words, characters in them, symbols, repeated lines, repeated words, words
    said again at once, and lines with a word."""
    words, seen, lines = text.split(), set(), 0
    for line in text.split(b"\n"):
        if line.strip():
            seen.add(line)
            lines += 1
    chars = len(text.translate(None, _CONTINUATION + _SPACE))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), chars, symbols, lines - len(seen), *repeats(words), lines


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutter", "n_lines"]


def _shares() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / lines,
        "repeated_words": F.col("n_repeat_words") / words,
        "stutter": F.col("n_stutter") / words,
        "word_length": F.col("word_chars") / words,
    }


def _fences(sketch: DataFrame, groups: list[str]) -> DataFrame:
    """One row per group with ``n`` texts and, per measure, the lowest and highest good value."""
    merged = sketch.groupBy(*groups, "measure", "bucket").agg(F.sum("n").alias("n"))
    each = Window.partitionBy(*groups, "measure")
    merged = merged.select(
        "*", F.sum("n").over(each).alias("all"), F.sum("n").over(each.orderBy("bucket")).alias("upto")
    )
    value = F.when(F.col("bucket") == -(1 << 30), 0.0).otherwise(F.pow(F.lit(GROWTH), F.col("bucket") - 0.5))
    quartile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("all"), value))
    spreads = F.create_map(*[F.lit(x) for pair in SPREADS.items() for x in pair])
    reach = FENCE * F.greatest(F.col("high") - F.col("low"), spreads[F.col("measure")])
    lowest = F.when(F.col("measure").isin(*TWO_SIDED), F.col("low") - reach).otherwise(F.lit(-math.inf))
    return (
        merged.groupBy(*groups, "measure")
        .agg(F.max("all").alias("n"), quartile(0.25).alias("low"), quartile(0.75).alias("high"))
        .groupBy(*groups)
        .agg(
            F.max("n").alias("n"),
            F.map_from_entries(
                F.collect_list(F.struct("measure", F.struct(lowest.alias("low"), (F.col("high") + reach).alias("high"))))
            ).alias("fences"),
        )
    )


def judge(
    docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source",
    least_texts: int = LEAST_TEXTS,
) -> DataFrame:
    """One row per document with its counts and verdict.

    ``base_failed`` says that a text has under ``LEAST_WORDS`` words or over
    ``MOST_REPEATED`` percent of them in repeated passages; such texts, null and empty ones
    among them, do not enter the sketches. ``failed`` lists the measures outside the fences
    of the text's group, and ``kept`` is true if neither speaks against the text. A null
    language or source is a group of its own. Repeated rows stay repeated, and further
    columns are ignored.
    """
    columns = {id: "id", lang: "lang", source: "source", text: "text"}
    counted = with_text_columns(
        docs.select(*[F.col(f"`{c}`").alias(a) for c, a in columns.items()]),
        ", ".join(f"{c} long" for c in COUNTS),
        lambda: lambda texts: list(zip(*map(measures, texts))) or [[]] * len(COUNTS),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "quality-counts")

    shares = _shares()
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in shares.items()]))
    bucket = F.when(F.col("m.value") > 0, F.ceil(F.log("m.value") / math.log(GROWTH)).cast("int")).otherwise(-(1 << 30))
    sketch = (
        counted.where(~F.col("base_failed"))
        .select("lang", "source", each.alias("m"))
        .groupBy("lang", "source", F.col("m.measure").alias("measure"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sketch = stored(sketch, "quality-sketches")
    own, wide = _fences(sketch, ["lang", "source"]), _fences(sketch, ["lang"])
    everything = F.lit(True).alias("every")
    whole = _fences(sketch.select(everything, "measure", "bucket", "n"), ["every"])
    wide = wide.select(F.col("lang").alias("of lang"), F.col("n").alias("lang n"), F.col("fences").alias("lang fences"))
    fences = (
        own.join(wide, F.col("lang").eqNullSafe(F.col("of lang")))
        .withColumn("every", F.lit(True))
        .join(whole.select("every", F.col("fences").alias("all fences")), "every")
        .select(
            F.col("lang").alias("of lang"),
            F.col("source").alias("of source"),
            F.when(F.col("n") >= least_texts, F.col("fences"))
            .when(F.col("lang n") >= least_texts, F.col("lang fences"))
            .otherwise(F.col("all fences"))
            .alias("fences"),
        )
    )
    out = lambda m: ~shares[m].between(F.col("fences")[m]["low"], F.col("fences")[m]["high"])
    same = F.col("lang").eqNullSafe(F.col("of lang")) & F.col("source").eqNullSafe(F.col("of source"))
    judged = counted.join(fences, same, "left").withColumn(
        "failed", F.filter(F.array(*[F.when(out(m), F.lit(m)) for m in SPREADS]), lambda m: m.isNotNull())
    )
    return judged.select(
        F.col("id").alias(id),
        F.col("lang").alias(lang),
        F.col("source").alias(source),
        *COUNTS,
        "base_failed",
        "failed",
        (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"),
    )
