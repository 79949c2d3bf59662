"""Quality rules as a ledger: every rule is judged once, and policies read the stored bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.words import combine, map_batches, utf8

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: What is measured of each text; see ``measure``.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Every rule by name, as the SQL condition under which a text fails it.  Its place is its bit in the
#: ledger, so new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: The rules that reject a text, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "word_length"),
}


def measure(text: bytes) -> tuple[int, ...]:
    """The MEASURES of a text.

    Words are runs of anything but ASCII space.  Lines count if they hold a word, repeated ones if they
    equal an earlier line.  Repeated words lie in a window of five words found twice or more.
    """
    chars, words = text.decode(), text.split()
    lines = [line for line in chars.split("\n") if line.strip(SPACE)]
    return (
        len(words),
        len(chars) - sum(map(chars.count, SPACE)),
        sum(map(chars.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeat_words(words),
    )


def _repeat_words(words: list[bytes]) -> int:
    windows = combine(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    return int(len(np.unique(starts[:, None] + np.arange(WINDOW))))


def ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """(doc_id, the MEASURES, failed) per row of ``docs``; bit i of failed is set if rule i fails.

    A null text has no words and no lines.  Repeated rows stay repeated.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([measure(text) for text in utf8(batch.column(1))], np.int64).reshape(-1, len(MEASURES))
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], ["doc_id", *MEASURES])

    measured = map_batches(docs.select("doc_id", "text"), run, ", ".join(f"{c} long" for c in ("doc_id", *MEASURES)))
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(rules.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def policy_mask(policy: tuple[str, ...], rules: dict[str, str] = RULES) -> int:
    """The bits of the ledger that a policy looks at."""
    return sum(1 << i for i, name in enumerate(rules) if name in policy)


def passes(policy: tuple[str, ...], rules: dict[str, str] = RULES):
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablations(judged: DataFrame, policy: tuple[str, ...], rules: dict[str, str] = RULES) -> DataFrame:
    """(rule, n_failed, n_only): rows that fail each rule of a policy, and those that only it rejects.

    ``n_only`` rows would be kept if the policy dropped the rule.  Texts are not read again: rows are
    first counted by their failure bits, of which there are at most two to the number of rules.
    """
    mask = policy_mask(policy, rules)
    counts = judged.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    own = [F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit")) for i, name in enumerate(rules) if name in policy]
    each = counts.select("bits", "n", F.explode(F.array(*own)).alias("r"))
    fails = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
    )
