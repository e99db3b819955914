"""Quality rules for documents and for the hosts they come from, in built-in functions only.

A host is judged by the share of its documents that break a rule. A few bad pages say little about
a small host, so each share is shrunk towards a beta prior that is fitted to all hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    char_length,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
)

from loanbook.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    drop_documents,
    with_text_hash,
    let,
    matches,
)
from loanbook.llm.steps import salted_join, stored
from loanbook.sources.folders import temporary_work_folder

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The prior counts as at least and at most so many documents. The lower bound keeps one page from
# condemning its host, and the upper one lets a large host speak for itself.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """The first two limits reject a document. Breaking any of the first five counts against its
    host, which is rejected when its shrunk failure rate exceeds the last."""

    min_words: int = 10
    max_repeated_words_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_duplicate_lines_per_100_words: int = 5
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        words = col("n_words")
        repetitive = (
            100 * col("n_repeat_words") > self.max_repeated_words_percent * words
        )
        return (words < self.min_words) | repetitive

    def any_failed(self) -> Column:
        words = col("n_words")
        return (
            self.base_failed()
            | (100 * col("n_symbols") > self.max_symbols_per_100_words * words)
            | (
                100 * col("n_dup_lines")
                > self.max_duplicate_lines_per_100_words * words
            )
            | (col("word_chars") > self.max_mean_word_length * words)
        )


STANDARD_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Apply the rules to every document and to its host.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``host``, the ``text_statistics``,
    ``base_failed``, ``host_failure_rate`` (shrunk), ``host_kept``, and ``kept``, which holds if the
    document passes the base rules and its host is kept.

    A null or empty text has no words and fails. Long texts are read in full. A null host is no
    host: it has no rate and is never rejected. Repeated rows each count, a rate equal to the limit
    passes, and ids may be null. Other columns are ignored, and no rows give no rows.
    """
    measured = stored(
        with_text_hash(docs, col(host_column).cast("string").alias("host"))
        .select(*DOC_KEY_COLUMNS, "host", inline(array(text_statistics(col("text")))))
        .withColumn("host_key", array("host"))
    )
    with temporary_work_folder(docs.sparkSession, "hosts") as folder:
        hosts = measured.groupBy("host_key", "host").agg(
            F.count("*").alias("documents"),
            count_if(rules.any_failed()).alias("failures"),
        )
        hosts = stored(hosts, folder)
        alpha, beta = fit_beta_prior(hosts.filter(col("host").isNotNull()))
        rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
        rate = when(col("host").isNotNull(), rate).alias("host_failure_rate")
        verdicts = stored(hosts.select("host_key", "documents", rate))
    host_kept = coalesce(
        col("host_failure_rate") <= rules.max_host_failure_rate, lit(True)
    )
    return salted_join(
        measured, verdicts, ["host_key"], "documents", DOC_KEY_COLUMNS
    ).select(
        *DOC_KEY_COLUMNS,
        "host",
        *STATISTICS,
        rules.base_failed().alias("base_failed"),
        "host_failure_rate",
        host_kept.alias("host_kept"),
        (~rules.base_failed() & host_kept).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    rejected = evaluate_quality(docs, host_column, rules).filter(~col("kept"))
    return drop_documents(docs, rejected, host=docs[host_column].cast("string"))


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of the hosts' true failure rates, by the method of moments.

    Every host weighs the same, so that one huge host does not become the prior. The variance that
    sampling alone would cause is taken out of the variance between hosts.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    weakest, strongest = _PRIOR_STRENGTH
    if mean is None:
        return weakest / 2, weakest / 2
    strength = weakest
    if variance is not None and 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = max(1 / max(correlation, 1 / (strongest + 1)) - 1, weakest)
    return mean * strength, (1 - mean) * strength


def text_statistics(text: Column) -> Column:
    """A struct of counts, for words that are separated by ASCII white space.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``; ``n_dup_lines``, lines with a
    word that equal an earlier line; and ``n_repeat_words``, words inside five-word windows that the
    text has more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def measure(words: Column) -> Column:
        counts = (
            size(words),
            char_length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            let(lines, _count_duplicates),
            let(_word_ngrams(words), _count_words_in_repeats),
        )
        return struct(
            *(n.cast("long").alias(name) for n, name in zip(counts, STATISTICS))
        )

    return let(matches(text, WORD_PATTERN), measure)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _word_ngrams(words: Column) -> Column:
    firsts = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return transform(
        firsts, lambda _, n: concat_ws(" ", F.slice(words, n + 1, REPEAT_WINDOW))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Sorting brings equal windows together, so a long text costs n log n rather than n squared."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (entry.window == before.window) | (entry.window == after.window)

        return sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(gaps, lit(0), lambda words, gap: words + gap)

    entries = transform(
        windows, lambda w, at: struct(w.alias("window"), at.alias("start"))
    )
    count = let(let(sort_array(entries), repeated_starts), covered)
    return when(_count_duplicates(windows) > 0, count).otherwise(0)
