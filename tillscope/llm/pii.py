"""Information-theoretic sanitisation of personally identifiable information (PII).

Masking an address is not enough if it can be inferred from the surrounding words. Every address or
number matched by `pii_patterns` is a protected entity, and corpus-wide statistics measure how much
a word discloses about an entity (Sanchez and Batet, "C-sanitized", 2016):

    disclosure = PMI(entity; word) / IC(entity) = log(p(entity | word) / p(entity)) / -log p(entity)

The score is 0 for a word independent of the entity and 1 for a word that never occurs without it.
In documents that contain an entity, words above one threshold are generalised and words above a
second are removed. Other documents are unchanged. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    first,
    greatest,
    inline,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tillscope.llm import corpus
from tillscope.llm.pii_patterns import find_matching_spans, empty_spans, find_pii_spans

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
WORD_KINDS = ("revealing", "suggestive")


@dataclass(frozen=True)
class Thresholds:
    """Minimum disclosure scores for generalising (`suggestive`) or removing (`revealing`) a word.

    A word must co-occur with an entity in at least `min_texts` distinct texts. Without this minimum
    support, every word that occurs only once would appear to reveal any entity in the same text.
    """

    suggestive: float = 0.9
    revealing: float = 0.99
    min_texts: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.suggestive <= self.revealing <= 1 or self.min_texts < 1:
            raise ValueError(
                "Thresholds need 0 < suggestive <= revealing <= 1 and min_texts >= 1"
            )


def detect_pii(docs: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return each input `row` as a struct, with its PII `spans` and `sanitised` text.

    Entity spans come first, followed by the spans of disclosing words; words that overlap an entity
    get no span. A null or empty text has no spans and is unchanged. Duplicate texts all count
    towards the probabilities, but only once towards the minimum support. Ids are not used.
    """
    rows_df = docs.select(
        struct("*").alias("row"), corpus.text_or_empty().alias("text")
    )
    rows_df = rows_df.withColumn("spans", find_pii_spans(col("text")))
    clean_df = rows_df.filter(size("spans") == 0).select(
        "row",
        empty_spans().alias("spans"),
        col("row.text").cast("string").alias("sanitised"),
    )
    pii_df = corpus.materialise(
        rows_df.filter(size("spans") > 0).withColumn(
            "text_id", unhex(sha2("text", 256))
        )
    )
    disclosing_df = _find_disclosing_words(pii_df, corpus.texts(docs), thresholds)
    redacted_df = (
        pii_df.join(corpus.materialise(disclosing_df), "text_id", "left")
        .select("row", "text", concat("spans", _word_spans()).alias("spans"))
        .select(
            "row", "spans", _redact_spans(col("text"), col("spans")).alias("sanitised")
        )
    )
    return clean_df.unionByName(redacted_df)


def redact_pii(docs: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Redact PII from the `text` column, preserving all rows and other columns.

    Each entity is replaced by its kind, such as `[email]`; overlapping entities are merged under
    the first one's kind. Suggestive words become `[number]`, `[name]` or `[word]`, and revealing
    words are removed.
    """
    detected_df = detect_pii(docs, thresholds)
    redacted_df = detected_df.select(
        col("row").withField("text", col("sanitised")).alias("row")
    )
    return redacted_df.select("row.*")


def _find_disclosing_words(
    pii_df: DataFrame, docs: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return a `kinds` map per `text_id`, from each word disclosing an entity in it to its kind."""
    deduplicated_df = corpus.materialise(
        pii_df.groupBy("text_id").agg(
            count("*").alias("copies"),
            first("text").alias("text"),
            first(array_distinct("spans.value")).alias("entities"),
        )
    )
    mentions_df = deduplicated_df.select(
        "text_id", "copies", explode("entities").alias("entity")
    )
    frequent_entities_df = corpus.materialise(
        _count_docs_with_min_support(
            mentions_df,
            ["entity"],
            "entity_docs",
            thresholds.min_texts,
            _text_set_fingerprint(),
        )
    )
    text_entities_df = (
        mentions_df.join(frequent_entities_df, "entity")
        .withColumn("entity", col("footprint"))
        .groupBy("text_id")
        .agg(collect_set(struct("entity", "entity_docs")).alias("recurring"))
    )
    contexts_df = corpus.materialise(
        deduplicated_df.join(text_entities_df, "text_id").select(
            "text_id", "copies", "recurring", _words()
        )
    )
    cooccurrences_df = contexts_df.select(
        "text_id", "copies", "words", inline("recurring")
    ).select(
        "text_id", "copies", "entity", "entity_docs", explode("words").alias("word")
    )
    pair_counts_df = _count_docs_with_min_support(
        cooccurrences_df,
        ["entity", "entity_docs", "word"],
        "shared_docs",
        thresholds.min_texts,
    )
    disclosing_df = _compute_disclosure_scores(pair_counts_df, docs).filter(
        col("disclosure") >= thresholds.suggestive
    )
    kind = when(F.max("disclosure") >= thresholds.revealing, "revealing").otherwise(
        "suggestive"
    )
    return (
        cooccurrences_df.join(corpus.materialise(disclosing_df), ["entity", "word"])
        .groupBy("text_id", "word")
        .agg(kind.alias("kind"))
        .groupBy("text_id")
        .agg(map_from_entries(collect_list(struct("word", "kind"))).alias("kinds"))
    )


def _text_set_fingerprint() -> Column:
    """Return an aggregate expression for the 128-bit fingerprint of a set of texts.

    Entities that occur in exactly the same texts have the same disclosure score for every word.
    Merging them means a recurring list of addresses is paired with its words once, not per address.
    """
    hashes = (
        bit_xor(xxhash64(lit(half), "text_id")).alias(half) for half in ("high", "low")
    )
    return struct(*hashes).alias("footprint")


def _count_docs_with_min_support(
    df: DataFrame, keys: list[str], count_col: str, min_texts: int, *extra_aggs: Column
) -> DataFrame:
    """Count documents per key as `count_col`, for keys in at least `min_texts` distinct texts."""
    counts_df = df.groupBy(*keys).agg(
        F.sum("copies").alias(count_col), count("*").alias("texts"), *extra_aggs
    )
    return counts_df.filter(col("texts") >= min_texts).drop("texts")


def _compute_disclosure_scores(pair_counts_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute `disclosure` for each co-occurring `entity` and `word` from corpus-wide counts."""
    doc_freq_df = (
        docs.select(_words())
        .select(explode_outer("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("word_docs"))
    )
    information_content = -log(col("entity_docs") / docs.agg(count("*")).scalar())
    conditional_information = -log(col("shared_docs") / col("word_docs"))
    disclosure = 1 - try_divide(conditional_information, information_content)
    # Materialise both sides so adaptive query execution can split partitions skewed by common words.
    return (
        corpus.materialise(pair_counts_df)
        .join(corpus.materialise(doc_freq_df), "word")
        .select("entity", "word", disclosure.alias("disclosure"))
    )


def _words() -> Column:
    return array_distinct(
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    ).alias("words")


def _word_spans() -> Column:
    """Return the spans of a row's disclosing words that do not overlap an entity span."""

    def is_outside_entities(word: Column) -> Column:
        return ~exists(
            "spans",
            lambda span: (span["start"] < word["end"]) & (word["start"] < span["end"]),
        )

    word_spans = find_matching_spans(
        col("text"), WORD_PATTERN, lambda word: col("kinds")[lower(word)]
    )
    return when(col("kinds").isNull(), empty_spans()).otherwise(
        F.filter(word_spans, is_outside_entities)
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def make_state(position: Column, output: Column) -> Column:
        return struct(position.alias("position"), output.alias("written"))

    def redact_span(state: Column, span: Column) -> Column:
        gap = span["start"] - state["position"]
        segment = concat(
            text.substr(state["position"] + 1, gap), _replacement_text(span)
        )
        return make_state(
            greatest(state["position"], span["end"]),
            concat(state["written"], when(gap >= 0, segment).otherwise("")),
        )

    def append_remainder(state: Column) -> Column:
        return concat(state["written"], substr(text, state["position"] + 1))

    return aggregate(
        sort_array(spans), make_state(lit(0), lit("")), redact_span, append_remainder
    )


def _replacement_text(span: Column) -> Column:
    return (
        when(span["kind"] == "revealing", "")
        .when(span["kind"] != "suggestive", concat(lit("["), span["kind"], lit("]")))
        .when(span["value"].rlike(r"^\p{N}+$"), "[number]")
        .when(span["value"].rlike(r"^\p{Lu}"), "[name]")
        .otherwise("[word]")
    )
