"""Groups error messages that differ only in ids, numbers or names into templates.

Words with a digit are variable from the start.  Then messages that are equal but
for one word are brought together: every message proposes a place for each of its
words, and takes the proposal that most others share.  That needs no order, so
the templates don't depend on how the messages are dealt to tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.events import is_json_object, leaf, request_view
from tollgate.session import read_table

ERRORS = ["transaction.response.error", "integration.response.error", "authorizer.response.error"]
ANY = "<*>"

# A word becomes variable if at least this many different ones stand there.
LEAST_VARIANTS = 3


def error_texts(envelopes: DataFrame) -> DataFrame:
    """(text) of every error in the logs: error fields, and messages that aren't JSON at all."""
    requests = request_view(envelopes)
    plain = F.when(~F.coalesce(is_json_object(), F.lit(False)) & ~F.startswith("message", F.lit("{")), F.col("message"))
    texts = requests.select(F.explode(F.array(*(leaf(path) for path in ERRORS), plain)).alias("text"))
    return texts.where(F.col("text").isNotNull() & ~F.col("text").rlike(r"^\s*\z") & ~F.col("text").isin("-", "(none)"))


def message_templates(texts: DataFrame) -> DataFrame:
    """template, texts (distinct ones) and occurrences for all rows of `texts` (text); none may be blank."""
    counts = texts.groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    words = F.transform(F.split(F.regexp_replace("text", r"^\s+|\s+\z", ""), r"\s+"), lambda w: F.when(w.rlike("[0-9]"), F.lit(ANY)).otherwise(w))
    plain = counts.groupBy(words.alias("words")).agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("occurrences"))

    # a proposal leaves one word open; a single word can't be more than half of a template
    word = plain.where(F.size("words") > 1).select("words", F.posexplode("words").alias("at", "word"))
    opened = F.transform("words", lambda w, i: F.when(i == F.col("at"), F.lit(ANY)).otherwise(w))
    proposals = word.select("words", opened.alias("template"), F.col("at"))
    shared = proposals.groupBy("template", "at").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= LEAST_VARIANTS)
    best = proposals.join(shared, ["template", "at"]).groupBy("words").agg(F.max(F.struct("variants", "template", "at")).alias("best"))
    # others may have taken another proposal, so that nothing differs any more
    taken = best.groupBy("best").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("best")
    best = best.join(taken, "best").select("words", F.col("best.template").alias("template"))
    final = plain.join(best, "words", "left").select(F.array_join(F.coalesce("template", "words"), " ").alias("template"), "texts", "occurrences")
    return final.groupBy("template").agg(F.sum("texts").alias("texts"), F.sum("occurrences").alias("occurrences"))


def error_message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of error in the logs, with the number of different messages and of all messages."""
    return message_templates(error_texts(read_table(spark, tables_dir, "log_envelopes")))
