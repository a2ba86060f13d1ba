"""Text quality statistics, computed per row with DataFrame functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import evaluate_once
from tillworks.llm.corpus import WHITESPACE_CHARS, sanitize_text, extract_words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3


def compute_text_statistics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and the following counts over each row's full text.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols`` and ``n_upper``: characters matching ``SYMBOL_PATTERN``, and uppercase letters.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated trigrams, including the first occurrence.

    All counts are zero for null or empty text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    metadata = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *passthrough_cols)
    tokenized = docs.select(
        metadata.alias("row"), sanitize_text().alias("text")
    ).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
    }
    return tokenized.select(
        "row.*", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated n-grams in O(n log n) time by sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        joined = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        )
        return F.struct(joined.alias("words"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(ngrams) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: ngrams[i]["words"] == ngrams[i - 1]["words"]
        )

        def get_word_positions(i: Column) -> Column:
            starts = ngrams[i - 1]["start"], ngrams[i]["start"]
            return F.array(
                *(
                    start + offset
                    for start in starts
                    for offset in range(REPEAT_NGRAM_SIZE)
                )
            )

        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE), build_ngram
    )
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE,
        evaluate_once(F.sort_array(ngrams), count_covered_words),
    ).otherwise(0)
