"""Text measures of lyrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.session import pin

#: Listed words up to which every task gets all of them; beyond it both sides are shuffled.
SHARED_WORDS = 100_000

#: Letters, combining marks and decimal digits of any script make up words.
LETTER = "\\p{L}\\p{M}\\p{Nd}"


def _count(text: str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def listed_words(lists: DataFrame, column: str) -> DataFrame:
    """(``word``): every entry of a column of word lists, in lower case, each once."""
    return lists.select(F.explode(column).alias("word")).select(F.lower("word").alias("word")).where(F.col("word").rlike(f"^[{LETTER}]+$")).distinct()


def lyrics_statistics(tracks: DataFrame) -> DataFrame:
    """Sentences, words, their length and swear words of each row's lyrics; NULL lyrics have no measure.

    A sentence is a line that holds a word. Swear words are those that any row lists. While the lists of all rows together are
    short, they go to the words of the lyrics, which stay where they are; the words themselves are never sent to every task.
    """
    n_tokens = _count("lyrics", f"[{LETTER}]+")
    letters = F.char_length(F.regexp_replace("lyrics", f"[^{LETTER}]+", ""))
    # From the first letter on a match takes the rest of the line, so each line counts once.
    counted = tracks.select("rec_no", _count("lyrics", f"[{LETTER}][^\\r\\n]*").alias("n_sentences"), n_tokens.alias("n_tokens"), letters.alias("_letters"))
    words = tracks.select("rec_no", F.explode(F.regexp_extract_all("lyrics", F.lit(f"([{LETTER}]+)"))).alias("word")).withColumn("word", F.lower("word"))
    listed = [listed_words(tracks, f"{kind}_words").withColumn("kind", F.lit(kind)) for kind in ("swear_it", "swear_en")]
    listed = pin(listed[0].unionByName(listed[1]))
    listed = listed.hint("broadcast" if listed.count() <= SHARED_WORDS else "merge")
    found = words.join(listed, "word").groupBy(F.col("rec_no").alias("_rec_no")).agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("swear_it", "swear_en")])
    swears = lambda kind: F.when(F.col("n_tokens").isNotNull(), F.coalesce(kind, F.lit(0))).alias(kind)
    return counted.join(found.hint("merge"), F.col("rec_no") == F.col("_rec_no"), "left").select(
        "rec_no", "n_sentences", "n_tokens", F.try_divide("_letters", "n_tokens").alias("char_per_tok"),
        F.try_divide("n_tokens", "n_sentences").alias("tokens_per_sentence"), swears("swear_it"), swears("swear_en"))
