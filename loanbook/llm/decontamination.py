"""Finding benchmark text in training documents by winnowing, in built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k words and keeps the smallest hash of
every w consecutive ones. The choice depends on those k + w - 1 words alone, so any shared span of
that length selects the same fingerprint in the document and in the benchmark. Fingerprints are
joined, each hit is extended to the whole benchmark window around it and compared word for word,
and the confirmed windows merge into maximal spans.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from loanbook.llm.documents import (
    DOC_KEY_COLUMNS,
    drop_documents,
    with_text_hash,
    lower_ascii,
    matches,
)
from loanbook.llm.spans import total_span_length
from loanbook.llm.steps import lookup_join, stored
from loanbook.scaling.joins import null_safe_join
from loanbook.sources.folders import temporary_work_folder

# ASCII letters and digits, and everything beyond ASCII.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_SPANS_TYPE = "array<struct<start:int,end:int>>"
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """One row for each distinct document in which a window of a benchmark item occurs.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item. The columns
    are ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (maximal half-open ranges of the words
    hit) and ``item_ids`` (sorted).
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    with temporary_work_folder(docs.sparkSession, "decontamination") as folder:
        index = stored(_index_benchmark(benchmark, window), folder)
        guarantees = sorted(
            row[0] for row in index.select("guarantee").distinct().collect()
        )
        index_bytes = octet_length(concat_ws("", "passage", "item_id"))
        seeds = _document_fingerprints(docs, guarantees or [window], window)

        start = col("place") - col("lead")
        extended = F.slice("context", start - col("context_start") + 1, col("length"))
        confirmed = when(start >= 0, concat_ws(" ", extended) == col("passage"))
        span = struct(start.alias("start"), (start + col("length")).alias("end"))
        hits = (
            lookup_join(
                seeds,
                index,
                "fingerprint",
                index_bytes,
                [*DOC_KEY_COLUMNS, "place"],
                folder,
            )
            .filter(confirmed)
            .groupBy(*DOC_KEY_COLUMNS, "n_words")
            .agg(
                sort_array(collect_set(span).start).alias("starts"),
                sort_array(collect_set(span).end).alias("ends"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        spans = _merge_spans(col("starts"), col("ends"))
        return stored(hits).select(
            *DOC_KEY_COLUMNS, "n_words", spans.alias("spans"), "item_ids"
        )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_hit_percent: int = 5
) -> DataFrame:
    """Measure how much of each document is text of the ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row: the columns of ``benchmark_overlaps``, ``n_hit``, and
    ``contaminated``, which holds if words are hit and they make up ``min_hit_percent`` or more.
    A-Z are lower-cased, and ASCII punctuation and white space separate words.

    A null or empty text, of a document or an item, has no words and matches nothing. Long texts are
    read in full. An item without an id still hits words but is not listed. Repeated rows get the
    same result, repeated items count once, and document ids may be null. Other columns are ignored.
    No documents give no rows, and with no items every document is clean.
    """
    overlaps = find_benchmark_overlaps(docs, benchmark, window).drop("n_words")
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    sized = with_text_hash(docs).select(*DOC_KEY_COLUMNS, n_words.alias("n_words"))
    filled = {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    report = null_safe_join(sized, overlaps, DOC_KEY_COLUMNS, "left").withColumns(
        filled
    )
    return _with_contamination_flag(report, min_hit_percent)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_hit_percent: int = 5
) -> DataFrame:
    """The rows that ``contamination_report`` finds clean, with all their columns."""
    judged = _with_contamination_flag(
        find_benchmark_overlaps(docs, benchmark, window), min_hit_percent
    )
    return drop_documents(docs, judged.filter("contaminated"))


def _with_contamination_flag(report: DataFrame, min_hit_percent: int) -> DataFrame:
    n_hit = col("n_hit")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return report.withColumn("n_hit", total_span_length("spans")).withColumn(
        "contaminated", contaminated
    )


def _tokenize() -> Column:
    return matches(lower_ascii("text"), WORD_PATTERN)


def _ngram_length(guarantee: int) -> int:
    return guarantee // 2 + 1


def _with_packed_hashes(rows: DataFrame, guarantees: list[int]) -> DataFrame:
    """Add a mark for each gram of ``words`` in the span at place ``at``, and for the one before.

    A mark has the gram's hash in its high bits and its place in the low ones, so that a tie goes to
    the leftmost gram. One row per place and one column per gram keep all of this in generated code,
    where a lambda over the array would be interpreted.
    """
    at, marks = col("at"), {}
    hashes = {
        f"hash{n}": xxhash64(get("words", at + n)) for n in range(-1, max(guarantees))
    }
    for guarantee in guarantees:
        gram = _ngram_length(guarantee)
        for start in range(-1, guarantee - gram + 1):
            terms = (shiftleft(f"hash{start + word}", word) for word in range(gram))
            digest = reduce(lambda a, b: a.bitwiseXOR(b), terms).bitwiseAND(
                ~_POSITION_MASK
            )
            marks[f"mark{guarantee}_{start}"] = digest.bitwiseOR(at + start)
    return rows.withColumns(hashes).withColumns(marks)


def _min_packed_hash(guarantee: int, first: int = 0) -> Column:
    """The smallest mark among ``guarantee`` words that begin ``first`` words after ``at``."""
    starts = range(first, first + guarantee - _ngram_length(guarantee) + 1)
    marks = [col(f"mark{guarantee}_{start}") for start in starts]
    return least(*marks) if len(marks) > 1 else marks[0]


def _unpack_fingerprint() -> Column:
    return shiftright("mark", _POSITION_BITS).alias("fingerprint")


def _place() -> Column:
    return col("mark").bitwiseAND(_POSITION_MASK).cast("int")


def _index_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Each window as a ``passage`` of ``length`` words, whose fingerprint is ``lead`` words in.

    A shorter item is winnowed at the largest power of two that it reaches, so documents need few
    sets of fingerprints however many lengths there are.
    """
    length = least(size("words"), lit(window))
    starts = when(length > 0, sequence(lit(0), size("words") - length))
    levels = [window, *(1 << power for power in reversed(range(window.bit_length())))]
    return (
        benchmark.select("item_id", _tokenize().alias("words"))
        .withColumn("at", explode(starts))
        .transform(_with_packed_hashes, levels)
        .withColumn(
            "mark", coalesce(*(when(length >= n, _min_packed_hash(n)) for n in levels))
        )
        .select(
            _unpack_fingerprint(),
            (_place() - col("at")).alias("lead"),
            coalesce(*(when(length >= n, n) for n in levels)).alias("guarantee"),
            length.alias("length"),
            concat_ws(" ", F.slice("words", col("at") + 1, window)).alias("passage"),
            "item_id",
        )
        .distinct()
    )


def _document_fingerprints(
    docs: DataFrame, guarantees: list[int], window: int
) -> DataFrame:
    """Each selected fingerprint with its ``place`` and the words that a hit could extend over."""
    at = col("at")

    def newly_selected(guarantee: int) -> Column:
        mark = _min_packed_hash(guarantee)
        is_new = (mark != _min_packed_hash(guarantee, -1)) | (at == 0)
        return when(is_new & (at + guarantee <= size("words")), mark)

    context_start = greatest(_place() - window + 1, lit(0))
    # As a plain projection, hashing the whole text would be deferred into the loop over its words.
    once_per_text = inline(array(struct(*DOC_KEY_COLUMNS, _tokenize().alias("words"))))
    return (
        with_text_hash(docs)
        .select(once_per_text)
        .select("*", posexplode_outer("words").alias("at", "word"))
        .transform(_with_packed_hashes, guarantees)
        .withColumn(
            "mark", stack(lit(len(guarantees)), *map(newly_selected, guarantees))
        )
        .filter(col("mark").isNotNull())
        .select(
            *DOC_KEY_COLUMNS,
            size("words").cast("long").alias("n_words"),
            _unpack_fingerprint(),
            _place().alias("place"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, 2 * window - 1).alias("context"),
        )
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Maximal disjoint ranges, from the sorted starts and the sorted ends of overlapping ones."""
    opens = F.filter(starts, lambda start, at: (at == 0) | (start > get(ends, at - 1)))
    closes = F.filter(
        ends, lambda end, at: coalesce(get(starts, at + 1) > end, lit(True))
    )
    return arrays_zip(opens, closes).cast(_SPANS_TYPE)
